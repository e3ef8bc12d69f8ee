"""cardlens: card-payment approval analytics on Apache Spark.

The library validates and enriches authorisation attempts, scores their risk
and chance of approval, recommends checkout solutions, explains declines,
decides which declines to retry, and trains the supporting models. Every job
is a DataFrame transformation that Spark plans and distributes; nothing pulls
fact rows onto the driver.

Layout:

- ``sources``    typed reads of the raw tables, feed ingestion, table writers
- ``functions``  code lists and Column-level rules (pure expressions)
- ``operators``  validation, de-duplication, enrichment joins, retry linking,
                 per-cardholder windows and folds
- ``plans``      reports and per-transaction decisions built from the above
- ``streaming``  the same transforms on Structured Streaming sources
- ``ml``         feature tables, model training and scoring with pyspark.ml
- ``jobs``       one entry point per job, taking (spark, table_root)
"""

__version__ = "0.1.0"
