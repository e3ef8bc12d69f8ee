"""Reference SQL of the publishing jobs: the row count of every table they publish (DuckDB)."""

from cardlens.plans import approvals_sql, declines_sql, questions_sql, retries_sql


def _count(label_sql: str, sql: str) -> str:
    return f"SELECT {label_sql}, count(*) AS rows FROM ({sql})"


_GOLD = {
    "gold_reason_distribution": declines_sql.REASON_DISTRIBUTION,
    "gold_decline_recommendations": questions_sql.DECLINE_RECOMMENDATIONS,
    "gold_issuer_performance": declines_sql.ISSUER_PERFORMANCE,
}

PUBLISH_DECLINE_GOLD = " UNION ALL ".join(
    _count(f"'{name}' AS gold_table", sql) for name, sql in _GOLD.items()) + " ORDER BY gold_table"

_BOARDS = {
    "approvals": (5, approvals_sql.REFERENCE_SQL, [
        "approval_overview", "approval_hourly_trend", "approval_by_geography", "approval_by_solution",
        "approval_by_category", "approval_by_network", "approval_by_type", "approval_by_hour_of_day",
        "high_risk_approved", "low_risk_declined", "approval_by_3ds", "approval_by_border"]),
    "declines": (5, declines_sql.REFERENCE_SQL, [
        "decline_overview", "decline_reason_share", "decline_daily_trend", "decline_geography_share",
        "decline_by_category", "decline_by_hour_of_day", "decline_week_heatmap", "decline_root_cause_share",
        "decline_by_issuer", "recoverable_declines", "decline_by_risk_band", "top_declining_merchants"]),
    "retries": (10, retries_sql.REFERENCE_SQL, [
        "retry_overview", "retry_by_reason", "retry_by_attempt", "retry_by_delay_bucket", "retry_by_geography",
        "retry_daily_trend", "retry_insufficient_funds", "blocked_retries", "retry_roi", "retry_by_cardholder",
        "retry_by_merchant", "retry_queue"]),
}

DASHBOARD_REFRESH = " UNION ALL ".join(
    _count(f"'{board}' AS dashboard, '{name}' AS report, {minutes} AS refresh_minutes", sql[name])
    for board, (minutes, sql, names) in _BOARDS.items() for name in names) + " ORDER BY dashboard, report"

REFERENCE_SQL = {"publish_decline_gold": PUBLISH_DECLINE_GOLD, "dashboard_refresh": DASHBOARD_REFRESH}
