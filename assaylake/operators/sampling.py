"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.operators.skew import lookup
from assaylake.session import materialize

_BIN_BITS = 16


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_cols: Sequence[str],
    one_in: int,
    seed: int = 0,
) -> DataFrame:
    """Sample `ceil(n / one_in)` of each stratum's n rows, and add n as `stratum_size`.

    Selects the rows with the lowest hashes of `id_cols`, so the sample is independent of input
    order and partitioning. To avoid sorting a whole stratum, a histogram of the hashes locates
    the cutoff bin where the sample size is reached, and only that bin's rows are ranked. `df` is
    scanned three times and should be materialized.
    """
    row_hash = F.xxhash64(F.lit(seed), *id_cols)
    binned = df.withColumns(
        {"_lot": row_hash, "_bin": F.shiftright(row_hash, 64 - _BIN_BITS)}
    )
    stratum_window = Window.partitionBy(*strata)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_bin")) - F.col(
        "count"
    )
    cutoff_bins = materialize(
        binned.groupBy(*strata, "_bin")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("_places", F.ceil(F.col("stratum_size") / one_in) - preceding_count)
        .filter(F.col("_places").between(1, F.col("count")))
        .select(*strata, "stratum_size", "_places", F.col("_bin").alias("_last_bin"))
    )
    binned = lookup(
        binned, cutoff_bins, strata, "inner", spread_by=id_cols, null_safe=True
    )
    below_cutoff = binned.filter(F.col("_bin") < F.col("_last_bin"))
    cutoff_sample = (
        binned.filter(F.col("_bin") == F.col("_last_bin"))
        .withColumn(
            "_place", F.row_number().over(stratum_window.orderBy("_lot", *id_cols))
        )
        .filter(F.col("_place") <= F.col("_places"))
    )
    columns = [*df.columns, "stratum_size"]
    return below_cutoff.select(*columns).unionByName(cutoff_sample.select(*columns))
