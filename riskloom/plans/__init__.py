"""Credit risk jobs. Each reads the tables in ``data_dir`` and returns its result as a DataFrame.

Jobs that write tables or models also take an ``output_dir``, which must not contain a previous run
unless the job is documented as resumable. If it is omitted, they write to a new subdirectory of
``spark.checkpoint.dir``. ``sql/`` contains plain DuckDB reference queries for the jobs with exact results.
"""
