"""Column expressions for timestamps, numbers, units and labels, plus a few DataFrame helpers.

Like those in ``pyspark.sql.functions``, the expressions take columns or column names. None of them
depends on the session's time zone or ANSI setting.
"""
