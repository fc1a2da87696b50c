"""Ready-made jobs: each reads the shop tables from a folder and returns a DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds one Parquet file per
table (``<folder>/<table>.parquet``), and reads whole tables.
"""
