"""Named jobs: each reads the tables of a folder and returns its result DataFrame.

Every job takes ``(spark, tables_dir)``. Where a job's result can be stated in SQL, the
module holds that SQL beside the job (``*_SQL`` constants, DuckDB dialect over views named
after the tables) as an independent statement of what the job returns; the tests compare
the two.
"""
