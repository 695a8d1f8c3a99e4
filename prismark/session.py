"""Session helpers: table loading, shared work folders and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from prismark.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet`` with its declared schema.

    Declaring the schema avoids an inference pass and pins column types, so a
    changed file fails loudly at the scan instead of silently re-typing columns.
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must exist (every executor has to reach the
    folder). In local mode only, an unset value is replaced by a fresh folder
    of this run, which is also registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="prismark-")
    sc.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the shared folder for one job's output."""
    return os.path.join(shared_dir(spark), "prismark", *parts)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no earlier run used."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded frame.

    Used inside iterative jobs and before plans that reuse a nondeterministic
    ordering, so that a lost executor recomputes from stable files rather than
    from a long lineage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
