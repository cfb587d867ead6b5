"""Jobs over the raw tables, one module per source domain.

Every job takes the Spark session and the folder that holds the raw tables
and returns a DataFrame; writers that keep tables current take target paths.
"""
