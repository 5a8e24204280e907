"""Latest and tradeable forecasts, portfolio totals and accuracy metrics."""
