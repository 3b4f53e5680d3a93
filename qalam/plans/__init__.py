"""Ready-made jobs over a folder of corpus tables.

Each job is a function ``(spark, base_dir) -> DataFrame`` that reads the
tables it needs from ``base_dir`` (one ``<name>.parquet`` per table), runs
its Spark plan and returns the result, writing tables, models or stream
output to fresh folders under the session's shared checkpoint folder where
the job calls for it.
"""
