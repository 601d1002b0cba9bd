"""Jobs and reports, with one package per business domain.

A package contains up to three kinds of function:

* transforms, which take DataFrames, apply the business rules and return a DataFrame;
* jobs, which take a session and paths, then read, transform, write and archive data;
* reports, which take a session and a directory of Parquet tables and return a DataFrame.

Each package's ``duckdb_sql`` module provides reference SQL implementations of its reports for the tests.
"""
