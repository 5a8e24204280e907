"""Read the raw feeds, validate each record, and decode valid records into typed time series.

Each feed has a ``check_*`` function that adds a ``status`` column: ``ok`` or the rejection
reason. Decoders consume the valid rows, and ``quarantine`` stores the rejected ones.
"""
