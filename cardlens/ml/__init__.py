"""Feature tables, model training and scoring with pyspark.ml (all distributed)."""
