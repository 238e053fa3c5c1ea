"""Brute-force, pure Python reference implementations of the jobs that cannot be expressed in SQL.

They share no code with the library. Each public function is named after its job, takes a function that reads a table
as a list of dicts, and yields the job's expected rows as tuples.
"""
