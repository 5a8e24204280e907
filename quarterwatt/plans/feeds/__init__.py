"""Decode, validate and persist the raw feeds."""
