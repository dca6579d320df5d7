"""Session helpers: shared scratch folders, bounded broadcasts, lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is broadcast only after its row count is checked against a bound.
DEFAULT_BROADCAST_ROWS = 2_000_000


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local session without the
    setting gets a fresh folder of its own; a cluster session without it is
    an error, because a machine-local folder does not survive executor loss.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder for checkpoints")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="couponcraft-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder as Parquet and read back.

    Wide tables take far less room than in a checkpoint, and later steps read only the columns they need.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when ``df`` is proven to hold at most ``max_rows`` rows.

    Beyond the bound the frame is returned unhinted, so the join falls back
    to a shuffle join that adaptive execution can split when keys are skewed.
    """
    rows = df.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return F.broadcast(df) if rows <= max_rows else df
