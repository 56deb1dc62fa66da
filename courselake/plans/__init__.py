"""Batch jobs for the course catalogue, organized by layer and subject area.

Each subpackage contains transformations (DataFrame to DataFrame) and jobs (which write to a lake).
Its ``queries`` module runs them on a directory of input tables, and its ``expected_sql`` module
provides independent reference queries for the tests, where DuckDB SQL can express them.
"""
