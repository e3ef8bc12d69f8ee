"""Reference SQL of the CSV export: each card_txns value as the text the files hold (DuckDB)."""

from cardlens.sources.tables import CARD_TXNS_SCHEMA


def _text(name: str, kind: str) -> str:
    if kind == "timestamp":
        return f"strftime({name} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS {name}"
    if kind == "boolean":
        return f"CASE WHEN {name} THEN 'true' WHEN NOT {name} THEN 'false' END AS {name}"
    return f"CAST({name} AS VARCHAR) AS {name}"


EXPORT_TRANSACTIONS_CSV = "SELECT " + ", ".join(
    _text(f.name, f.dataType.simpleString()) for f in CARD_TXNS_SCHEMA.fields) + " FROM card_txns"

REFERENCE_SQL = {"export_transactions_csv": EXPORT_TRANSACTIONS_CSV}
