"""End-to-end jobs over the trip and indicator tables.

Each job is a function ``job(spark, root, ...)`` where ``root`` is the folder
holding the input tables (``<root>/<table>.parquet``); keyword arguments
carry the job's parameters with their usual defaults.  Jobs return a
DataFrame; jobs that persist tables write them under the session's shared
folder (``spark.checkpoint.dir``) and return the stored result.
"""
