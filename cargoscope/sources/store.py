"""A folder of versioned Parquet tables with a commit log.

Parquet folders cannot be updated in place, and overwriting a folder that a
plan is still reading fails. Each table version is therefore written to a new
folder, and a small JSON commit record naming it is appended to the store's
log afterwards; the latest record of a table wins. A job that stops between
the two leaves the previous version current, which stands in for a
transaction. Several tables can be committed in one record file. Commit
records are tiny and are the only thing read back to the driver.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

_LOG_SCHEMA = "name string, seq long, path string, committed_at string"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked through Spark's own file listing."""
    try:
        spark.read.format("binaryFile").load(path).schema
        return True
    except AnalysisException:
        return False


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = f"{self.root}/_commits"

    def current_paths(self) -> dict[str, str]:
        """Current folder of every committed table, from one read of the log."""
        try:
            rows = self.spark.read.schema(_LOG_SCHEMA).json(self._log).collect()
        except AnalysisException:
            return {}
        latest: dict[str, tuple[int, str]] = {}
        for r in rows:
            if r["name"] not in latest or r["seq"] > latest[r["name"]][0]:
                latest[r["name"]] = (r["seq"], r["path"])
        return {name: path for name, (_, path) in latest.items()}

    def current_path(self, name: str) -> str | None:
        return self.current_paths().get(name)

    def read(self, name: str) -> DataFrame | None:
        path = self.current_path(name)
        return None if path is None else self.spark.read.parquet(path)

    def new_version_path(self, name: str) -> str:
        return f"{self.root}/{name}/v-{uuid.uuid4().hex}"

    def commit_many(self, paths: dict[str, str]) -> None:
        """Make already written folders the current versions of their tables, in one record file."""
        if not paths:
            return
        seq = time.time_ns()
        stamp = dt.datetime.now(dt.timezone.utc).isoformat()
        rows = [(name, seq, path, stamp) for name, path in paths.items()]
        self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").json(self._log)

    def commit(self, name: str, path: str) -> DataFrame:
        self.commit_many({name: path})
        return self.spark.read.parquet(path)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as a new version of `name` and make it current."""
        path = self.new_version_path(name)
        df.write.mode("overwrite").parquet(path)
        return self.commit(name, path)
