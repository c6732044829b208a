"""Job definitions, with one package per data domain.

In each package, `queries` runs the jobs on a directory of input tables, and `sql` provides
equivalent DuckDB queries so that the tests can compare the results.
"""
