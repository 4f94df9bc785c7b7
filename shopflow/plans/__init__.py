"""End-to-end jobs. Each public ``*_job(spark, data_dir)`` function reads the
input tables of a data folder and returns its result as a DataFrame."""
