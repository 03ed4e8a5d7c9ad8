"""DuckDB reference query for the daily backfill."""

from skytally.plans.reports_sql import build_report_rows_query

BACKFILL_DAILY_REPORTS = f"""
    SELECT part AS report_day, job, label, value FROM {build_report_rows_query("flight_records", part="captured_at::DATE")}
"""
