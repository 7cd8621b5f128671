"""Shared Spark helpers for corpus jobs: document join keys and checkpointing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.session import materialize

KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit.

    Each Python operator in a task holds several copies of a batch outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same `doc_id`."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("digest"),
    )


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only `key` and `text`, to avoid conflicts with other input columns."""
    use_small_batches(documents.sparkSession)
    return documents.select(document_key().alias("key"), text_or_empty().alias("text"))


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and let Spark clean up its upstream shuffle files.

    Later steps restart from the checkpoint, so a job's peak disk usage is that of its largest
    step rather than the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
