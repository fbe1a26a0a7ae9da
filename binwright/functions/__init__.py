"""Column expressions shared by all jobs. They use only built-in functions to benefit from Spark code generation.

Columns require an active Spark session, so fixed expressions are defined as functions rather than constants.
Larger expressions are cached because each step in building a Column requires a JVM call.
"""
