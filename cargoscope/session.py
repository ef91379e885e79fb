"""Session-level helpers: where jobs keep intermediate and output data.

Everything the library stores on its own account (warehouse snapshots, lineage
cuts, stream checkpoints) lives under the session's ``spark.checkpoint.dir``,
which on a cluster names shared storage that survives the loss of an executor.
On a cluster a
session without that setting is refused; a local session, whose executors all
share its machine, gets a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this session's own data, from spark.checkpoint.dir."""
    folder = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="cargoscope-")
        spark.conf.set(_CONF, folder)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return "/".join([work_dir(spark), "cargoscope", *parts, uuid.uuid4().hex])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame into the reliable checkpoint folder.

    Used where a result is read by several later plans or where a
    non-deterministic expression (a partition id) must be evaluated once.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
