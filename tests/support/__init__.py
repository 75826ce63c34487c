"""Helpers for building test tables and comparing results."""
