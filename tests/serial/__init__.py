"""Brute-force, row-by-row reference implementations, each named after the corresponding job."""
