"""Named jobs.

Each job takes a session and a folder holding the tables (one Parquet file or
folder per table, named ``<table>.parquet``) and returns a DataFrame.  Jobs
that persist anything write below ``<spark.checkpoint.dir>/sentrel``.
"""
