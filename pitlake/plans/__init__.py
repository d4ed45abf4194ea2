"""Business logic, with one package per domain.

In each package, the modules define DataFrame transformations, ``queries`` binds them to a folder of
tables, and each ``.sql`` file is the DuckDB reference implementation of one query, used in tests.
"""
