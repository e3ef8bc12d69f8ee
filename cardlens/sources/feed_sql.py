"""Reference SQL of the feed ingestion (DuckDB, over the raw feed): accepted records, one per id."""

from cardlens.sources.tables import NULLABLE_TRANSACTION_COLUMNS, TRANSACTION_SCHEMA


def _typed(name: str, kind: str) -> str:
    c = f"NULLIF(trim({name}), '')"
    if kind == "string":
        return c
    if kind == "timestamp":
        return (f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?Z?') "
                f"THEN try_strptime(regexp_replace(replace({c}, 'T', ' '), 'Z$', ''), "
                f"['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AT TIME ZONE 'UTC' END")
    if kind.startswith("decimal"):
        return f"CASE WHEN regexp_full_match({c}, '[+-]?\\d+(\\.\\d+)?') THEN TRY_CAST({c} AS {kind.upper()}) END"
    if kind == "int":
        return f"CASE WHEN regexp_full_match({c}, '\\d+') THEN TRY_CAST({c} AS INTEGER) END"
    if kind == "boolean":
        return f"CASE lower({c}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    raise ValueError(kind)


def _kind(field) -> str:
    t = field.dataType.simpleString()
    return {"integer": "int"}.get(t, t)


_FIELDS = [(f.name, _kind(f)) for f in TRANSACTION_SCHEMA.fields]
_TYPED = ",\n  ".join(f"{_typed(n, k)} AS {n}" for n, k in _FIELDS)
_RAW = ", ".join(f"NULLIF(trim({n}), '') AS raw_{n}" for n, _ in _FIELDS)
_TYPE_OK = " AND ".join(f"(t.raw_{n} IS NULL OR t.{n} IS NOT NULL)" for n, _ in _FIELDS)
_REQUIRED = " AND ".join(f"t.{n} IS NOT NULL" for n, _ in _FIELDS if n not in NULLABLE_TRANSACTION_COLUMNS)

INGEST_TRANSACTION_FEED = f"""
WITH f AS (SELECT DISTINCT * FROM txn_feed),
t AS (SELECT {_TYPED},
  {_typed('received_at', 'timestamp')} AS ingested_at, {_RAW} FROM f)
SELECT DISTINCT {", ".join(f"t.{n}" for n, _ in _FIELDS)}, t.ingested_at,
       CAST(t.timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM t
WHERE {_TYPE_OK} AND {_REQUIRED} AND t.amount > 0 AND t.fraud_score BETWEEN 0 AND 100
"""

REFERENCE_SQL = {"ingest_transaction_feed": INGEST_TRANSACTION_FEED}
