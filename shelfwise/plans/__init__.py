"""End-to-end jobs over one data folder.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the tables
it needs from ``data_dir`` (``<name>.parquet``), runs an analysis and returns
the result lazily. Jobs that also publish tables (ingest, cleaning, validation,
merges, streams) write them under the shared folder named by
``spark.checkpoint.dir`` and return the table they wrote.
"""
