"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from afterbell.sources.files import UniqueDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temp_dir: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. Only a local session may fall back to a temporary directory."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="afterbell-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{_temp_dir.get() or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Write checkpoints and scratch tables within this context to a temporary directory that is deleted on exit."""
    scratch_dir = UniqueDirectory(spark, get_checkpoint_dir(spark))
    token = _temp_dir.set(scratch_dir.uri)
    try:
        yield
    finally:
        _temp_dir.reset(token)
        scratch_dir.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared directory so that it is computed once and survives executor loss."""
    if _temp_dir.get():
        return checkpoint_to_parquet(df, "checkpoint")
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like `checkpoint`, but write Parquet for compression and column pruning."""
    path = new_scratch_dir(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
