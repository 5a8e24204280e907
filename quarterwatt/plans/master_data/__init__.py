"""Asset and contract master data."""
