"""Readers for the raw report table, agency CSV extracts and the model tables."""
