"""tidewater: a Spark-native pipeline for ship refuelling activity logs.

It turns an ordered, spreadsheet-style activity log into analysis-ready
transaction tables, enriches every transaction with anchorage status and
weather forecast measures over centred time windows, and audits the result.
Streams keep the hourly series current, new log sheets are ingested without
reprocessing old ones, and tables move in and out of statistical software
as .dta files. All work is expressed with the DataFrame API so that Catalyst plans it and
the cluster runs it in parallel.
"""

__version__ = "0.1.0"
