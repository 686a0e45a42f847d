"""Readers and writers of the pipeline's tables: log sheets, stage tables, closure table, .dta files."""
