"""Typed reads of the raw tables and the writers that land them."""
