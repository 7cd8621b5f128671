"""Spark session setup and shared scratch storage for intermediate results."""

import atexit
import contextlib
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A refresh or a stream has more distinct stages than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Paths written by `materialize` in this process.
_materialized: list[str] = []


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with library defaults. Master and sizing are left to spark-submit."""
    builder = SparkSession.builder.appName("assaylake")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def local_settings(cores: int) -> dict[str, str]:
    """Return local-mode settings that use every core even for inputs of a few megabytes."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    }


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@functools.cache
def _get_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="assaylake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A path that nobody has used yet, inside `spark.checkpoint.dir`."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_scratch_root(spark)}/{app_id}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to shared scratch storage as Parquet and read the result back.

    This survives executor loss, truncates the lineage, allows column pruning for each reader, and
    gives the optimizer the actual size instead of an estimate.
    """
    path = scratch_folder(rows.sparkSession, "step")
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    _materialized.append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextlib.contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders that `materialize` created inside the block.

    DataFrames that were built inside the block cannot be read afterwards; stored tables can.
    """
    initial_count = len(_materialized)
    try:
        yield
    finally:
        while len(_materialized) > initial_count:
            path = spark._jvm.org.apache.hadoop.fs.Path(_materialized.pop())
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a run report, via Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so straggler tasks overlap with other work."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = {
            name: pool.submit(inherit_job_group(step)) for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
