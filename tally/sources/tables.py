"""Parquet table access and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(_join(tables_dir, f"{name}.parquet"))


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables, stream checkpoints and job output of one run.

    It sits under the shared folder the cluster names in ``spark.checkpoint.dir``, so every executor
    sees it and it survives the loss of any one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return _join(_join(root, "tally"), f"{name}-{uuid.uuid4().hex[:12]}")
