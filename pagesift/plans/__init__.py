"""Built-in jobs that run against a data folder (see ``sources.tables``).

Each job takes a SparkSession and the folder path and returns a DataFrame. Persisted output goes to
a new database or folder under ``spark.checkpoint.dir``. ``sql/`` has reference SQL for many jobs.
"""
