"""Job entry points. Each takes a Spark session and directory paths, and returns a ``DataFrame``.

``data_dir`` holds the input tables. Jobs that write output also take ``out_dir``; if it is omitted,
they create a directory under ``spark.checkpoint.dir`` and log its path. Dates default to fixed
values so that runs are reproducible. ``sql/`` holds the reference query for each job whose result
can be expressed in SQL.
"""
