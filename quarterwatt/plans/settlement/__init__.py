"""Imbalance costs, invoices and the monthly margin."""
