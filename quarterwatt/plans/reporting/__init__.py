"""The performance report and its views."""
