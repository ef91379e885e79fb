"""Reference SQL for the jobs, in DuckDB's dialect, over the operational tables.

Each statement reads the operational tables as views under their own names
and states what the job of the same name returns, independently of the
Spark plan (reports with a fan-out join are written as that join). Queries
over the warehouse share `plans/sql/warehouse_rows.sql`, which states the
rows the warehouse build accepts; their own file continues its WITH clause.
Jobs over optimistic revision outcomes likewise continue
`operators/sql/revision_walk.sql`, a recursive query walking each client's
revisions in order.
Tests run both sides on the same tables and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PLANS = _HERE / "plans" / "sql"
_OPERATORS = _HERE / "operators" / "sql"

WAREHOUSE_QUERIES = [
    "client_segmentation_corrected",
    "on_time_delivery",
    "transit_by_route",
    "transit_by_vehicle_type",
    "route_failure_rates",
    "shipment_volume_trend",
    "top_clients_by_value",
    "clients_most_overdue",
    "revenue_by_period",
    "days_to_pay_by_client",
    "days_to_pay_by_status",
    "overdue_outstanding",
    "overdue_by_shipment_profile",
    "overdue_by_route_and_vehicle_type",
    "overdue_category",
    "overdue_ageing_summary",
    "geography_hierarchy",
    "calendar_hierarchy",
    "errors_by_run",
    "build_warehouse",
    "dim_geography",
    "dim_client",
    "dim_warehouse",
    "dim_vehicle",
    "dim_employee",
    "dim_route",
    "fact_shipments",
    "fact_invoices",
    "bridge_shipment_employees",
    "geography_uppercase",
    "strict_client_lookup",
    "delivery_scorecard",
    "client_retention_by_period",
    "erase_former_clients",
]
STANDALONE_PLAN_QUERIES = [
    "top_clients_corrected",
    "dim_date",
    "dim_status",
    "dim_vehicle_type",
    "dim_employee_role",
    "warehouse_stock_levels",
    "late_event_report",
    "client_balances_by_month",
    "delivery_stage_times",
]
OPERATOR_QUERIES = [
    "shipment_totals",
    "invoice_status",
    "event_chain_check",
    "staged_inventory",
    "inventory_discrepancies",
    "shipment_weight_reconciliation",
    "key_high_water",
    "insert_new_clients",
    "apply_client_revisions",
    "delete_cancelled_shipments",
    "delete_inactive_employees",
    "delete_old_clients_restricted",
    "apply_delete_requests",
    "csv_round_trip",
]
# Jobs over the optimistic revision outcomes; `operators/sql/revision_walk.sql`
# states the sequential fold as a recursive query and their files continue it.
REVISION_QUERIES = [
    "apply_client_revisions_optimistic",
    "client_revision_audit",
]


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL."""
    prefix = (_PLANS / "warehouse_rows.sql").read_text()
    out = {}
    for name in WAREHOUSE_QUERIES:
        body = (_PLANS / f"{name}.sql").read_text()
        out[name] = prefix.rstrip() + "\n" + body
    for name in STANDALONE_PLAN_QUERIES:
        out[name] = (_PLANS / f"{name}.sql").read_text()
    for name in OPERATOR_QUERIES:
        out[name] = (_OPERATORS / f"{name}.sql").read_text()
    walk = (_OPERATORS / "revision_walk.sql").read_text()
    for name in REVISION_QUERIES:
        out[name] = walk.rstrip() + "\n" + (_OPERATORS / f"{name}.sql").read_text()
    return out
