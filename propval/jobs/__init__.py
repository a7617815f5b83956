"""Named jobs: ``job(spark, base_dir) -> DataFrame``.

Each job reads the tables it needs from ``base_dir`` (one Parquet dataset per
table, ``<base_dir>/<table>.parquet``), runs one analysis from the operators
and returns the result lazily.  Where the result can be stated in SQL, the SQL
is kept beside the job as a module constant named for what it computes.
"""
