"""The start-up refresh: load, build the warehouse, then store the six reports.

The steps run in order, each stored and recorded before the next starts. Every
refresh has a folder of its own and does all its work anew. Only a refresh that
was stopped, and whose source files are still the same, is resumed at its first
unfinished step.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from cargoscope.plans import loading, reports
from cargoscope.plans.warehouse import WAREHOUSE_TABLES, build_warehouse, open_warehouse

REPORTS = ["top_clients", "route_performance", "employee_workload", "monthly_revenue", "route_efficiency", "client_segmentation"]
_STEP_SCHEMA = "refresh string, source_state string, step string"
_END = "end"


def _steps(spark: SparkSession, root: str) -> list[tuple[str, str, str]]:
    try:
        return [tuple(r) for r in spark.read.schema(_STEP_SCHEMA).json(f"{root}/_steps").collect()]
    except AnalysisException:
        return []


def _report(name: str, src: dict[str, DataFrame], dwh: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    if name == "top_clients":
        return reports.top_clients(src)
    if name == "route_performance":
        return reports.route_performance(src)
    if name == "employee_workload":
        return reports.employee_workload(src)
    if name == "monthly_revenue":
        return reports.monthly_revenue(dwh, as_of)
    if name == "route_efficiency":
        return reports.route_efficiency(dwh)
    return reports.client_segmentation(dwh)


def startup_refresh(
    spark: SparkSession, src: dict[str, DataFrame], root: str, as_of: dt.date, now: dt.datetime, source_state: str = ""
) -> DataFrame:
    """Run the refresh in a folder under `root`; returns (output_name, row_count) per stored output."""
    steps = _steps(spark, root)
    ended = {refresh for refresh, _, step in steps if step == _END}
    stopped = [refresh for refresh, state, _ in steps if refresh not in ended and state == source_state]
    refresh = stopped[0] if stopped else uuid.uuid4().hex
    done = {step for r, _, step in steps if r == refresh}
    folder = f"{root}/{refresh}"

    def mark(step: str) -> None:
        spark.createDataFrame([(refresh, source_state, step)], _STEP_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/_steps")

    if "load" not in done:
        loading.load_with_quarantine(spark, src, f"{folder}/load")
        mark("load")
    if "warehouse" in done:
        wh = open_warehouse(spark, f"{folder}/warehouse")
    else:
        wh = build_warehouse(spark, src, f"{folder}/warehouse", as_of=as_of, now=now, source_state=source_state)
        mark("warehouse")
    dwh = wh.tables()
    for name in REPORTS:
        if name not in done:
            _report(name, src, dwh, as_of).write.mode("overwrite").parquet(f"{folder}/reports/{name}")
            mark(name)
    outputs = {f"dwh.{t}": dwh[t] for t in WAREHOUSE_TABLES}
    outputs.update({name: spark.read.parquet(f"{folder}/reports/{name}") for name in REPORTS})
    counts = loading.row_counts(outputs)
    mark(_END)
    return spark.createDataFrame([(name, counts[name]) for name in outputs], "output_name string, row_count bigint")
