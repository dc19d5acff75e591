"""Jobs: each reads the input tables from a folder and returns its result DataFrame.

Every job has the signature ``job(spark, tables_dir, **params)``. Jobs that
produce tables other jobs consume also write them (see ``tillsight.session``).
Where a job's result can be stated in SQL, the module holds that statement as
a constant named ``<JOB>_SQL``, written for DuckDB over the same tables.
"""
