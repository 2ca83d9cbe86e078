"""Named queries over a folder of stored tables.

Each query is a function of ``(spark, tables_dir)`` that reads the tables it
needs with their declared schemas and returns a DataFrame.  Where plain SQL
can state the result, a DuckDB query over the same tables (registered as views
under their table names) sits beside the function as a constant named
``<QUERY>_SQL``; the tests compare the two.
"""
