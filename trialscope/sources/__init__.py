"""Readers of the input tables, configuration and summary files, and the shared store."""
