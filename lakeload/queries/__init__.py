"""Built-in jobs that run on the standard datasets in a data directory.

Each job takes a Spark session and that directory (see :mod:`lakeload.sources.datasets`) and returns
a DataFrame. Jobs never modify the data directory: they write files to a new location under
``spark.checkpoint.dir`` and create tables in a new database.

Where a job's result can be expressed in SQL, ``sql/<name>.sql`` holds a reference query in DuckDB's
dialect, and the tests compare the job's output against it.
"""
