"""Structured Streaming versions of the silver build and the windowed gold tables."""
