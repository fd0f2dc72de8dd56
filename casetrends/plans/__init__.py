"""Named jobs: each reads the landed tables from a folder and returns a DataFrame.

Every job takes ``(spark, data_dir, ...)``; tables it writes go to a folder
under the session's shared storage (``spark.checkpoint.dir``) unless a
``warehouse`` folder is given.
"""
