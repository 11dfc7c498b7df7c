"""Warehouse maintenance jobs. Each is a single call intended to be run by a scheduler."""
