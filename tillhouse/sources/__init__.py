"""Readers for input tables and raw source files, and writers for publishing results."""
