"""Batch jobs over a directory of campus tables.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that persist data also
take ``work_dir``: pass the same directory again to resume an interrupted job or to overwrite its previous output.
Each companion ``<module>_sql`` module holds the equivalent DuckDB queries that the tests use as a reference.
"""
