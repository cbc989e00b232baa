"""Named queries over a directory of Parquet tables, grouped by subject.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that wrap a job replay the
stored feed through it in a scratch directory and return its output. Where a result can be expressed
in plain SQL, a `.sql` file of the same name next to the query defines it; see `definitions`.
"""
