"""Predefined jobs for the shop dataset.

Each job takes a session and the source table directory, and returns a DataFrame. Jobs that write
data accept a dedicated ``warehouse`` and default to a temporary one. When rerun with the same
warehouse, jobs that replay loads or read streams resume where they stopped. Each module has a
companion ``<module>_sql`` that independently defines the expected results in DuckDB SQL for tests.
"""
