"""Readers for the network's files and tables, and the stores that jobs write to."""
