"""Session helpers: shared work folders and lineage cuts.

Jobs that write (CSV exports, saved models, curated tables, stream progress)
put their output under the shared folder named by ``spark.checkpoint.dir``, so
every executor of a cluster can read it back. The setting is read from the
session, never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses the SparkContext's checkpoint directory, falling back to the
    ``spark.checkpoint.dir`` setting (which is then installed on the context).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # The context appends its own uuid folder; share its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder path under the shared checkpoint folder, unique per call."""
    base = checkpoint_dir(spark)
    return "/".join([base, "loadcast", *parts, uuid.uuid4().hex])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and return it.

    Used after expensive steps (model training) so that downstream jobs and
    lost executors never recompute them.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
