"""Whole jobs: each function takes a session and a folder of input tables and returns a DataFrame.

Each ``*_SQL`` constant beside a job states the same answer in DuckDB SQL over the input
tables registered as views under their own names; the test suite compares the two.
"""
