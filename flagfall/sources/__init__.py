"""Readers and writers for files, relational tables and the warehouse."""
