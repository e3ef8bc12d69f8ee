"""Reusable DataFrame operators: validation, look-backs, joins, links, folds."""
