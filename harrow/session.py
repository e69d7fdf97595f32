"""Session helpers: the shared work folder and stable output locations.

Jobs that persist intermediate tables or write outputs put them under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be on
shared storage, since any executor may read what another wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    The session's checkpoint directory is also registered with the context so
    that ``DataFrame.checkpoint`` writes under it.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs that write tables"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root, never used before by any run."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Persist ``df`` reliably and cut its lineage.

    Used before numbering rows, where a recomputation after a lost executor
    must see exactly the same partitions and order. The checkpoint lands in
    the shared checkpoint folder, so it survives executor loss.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
