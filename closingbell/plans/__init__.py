"""Runnable jobs: each function takes a SparkSession and a data folder and
returns the job's result as a DataFrame (stored tables go below the shared
folder named by ``spark.checkpoint.dir``)."""
