"""Column expressions for string parsing, null-aware scalar functions and classification rules.

Every function takes column names (or any Spark SQL expression) and returns a ``Column`` of
built-in expressions, so no Python UDFs run on the executors.
"""
