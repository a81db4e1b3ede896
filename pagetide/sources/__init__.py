"""Readers for the standard tables, the dump archive, feed captures, topics and edit files."""
