"""Jobs and reports that connect operators and models to inputs and persisted outputs.

A job takes ``Inputs`` and a ``Store`` and writes its tables to that store. A report takes
``(spark, data_dir)`` and returns a DataFrame; any job it runs writes to a scratch store.
The ``*_sql`` modules reimplement the reports in DuckDB SQL as reference implementations for the tests.
"""
