"""Column expressions shared by the jobs.

Everything here builds built-in Spark expressions, so it runs inside whole-stage
code generation with no Python on the row path.
"""
