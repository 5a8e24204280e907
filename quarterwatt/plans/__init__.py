"""Runnable queries and jobs, grouped by business area.

Each is a function of ``(spark, input_dir)`` that returns a DataFrame. Jobs also write outputs under
``output_dir``, which defaults to a new directory in the cluster's shared checkpoint directory.
The adjacent ``.sql`` files are DuckDB reference implementations used by the tests.
"""
