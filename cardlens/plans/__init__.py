"""Reports and per-transaction decisions composed from the operators."""
