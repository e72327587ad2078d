"""Municipality-by-month social indicator panels on Spark.

Cleans and combines benefit payments, formal job movements, GDP, population,
school scores and state indices into one feature table keyed by municipality,
year and month; keeps it current by full rebuilds or lookback upserts; audits
any table for NULL, blank and missing values; fills numeric gaps with medians;
and exports results to CSV. Every step is a DataFrame operation planned by
Catalyst, so the same code runs on a laptop and on a cluster.
"""
