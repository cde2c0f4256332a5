"""Store intermediate results on shared storage so they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from storecast.sources.files import create_temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folders: dict[tuple[str, str], str] = {}


def _session_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = f"file://{tempfile.gettempdir()}"
    cache_key = (sc.applicationId, shared_dir)
    if cache_key not in _folders:
        _folders[cache_key] = create_temporary_folder(spark, shared_dir, "storecast")
    return _folders[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_session_folder(spark)}/{prefix}-{uuid4().hex}"


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir`, or a scratch path for callers that only need the returned DataFrame."""
    return out_dir or scratch_path(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a checkpoint, this supports column pruning, predicate pushdown and accurate size stats.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ensure_checkpoint_folder(spark: SparkSession) -> None:
    """Set the checkpoint directory to the shared scratch folder if none is configured."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_session_folder(spark))


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage of a small aggregate that is read several times."""
    ensure_checkpoint_folder(df.sparkSession)
    return df.checkpoint()
