"""Incremental jobs: hourly series kept current from streams, and log sheets ingested as they arrive."""
