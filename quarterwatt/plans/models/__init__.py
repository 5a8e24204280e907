"""Models trained on historical portfolio data."""
