"""Point-in-interval matching without a range join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.operators.sequences import SkewAwareWindow
from assaylake.session import materialize

# Events with equal timestamps sort as start, point, end, so both interval bounds are inclusive.
_OPENS, _POINT, _CLOSES = 0, 1, 2

# Each block spans 2**5 blocks of the level below; level 0 blocks are single points.
_FANOUT_BITS = 5
_FANOUT = 1 << _FANOUT_BITS


def find_covering_intervals(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Count the same-key intervals covering each point and find the one with the latest start.

    `points` has the columns key, id and time. `intervals` has key, id, start and end, where a
    null end means open-ended. Ids must be unique and of the same type on both sides. Returns
    `points` with `covering` and `interval_id`; ties on start are broken by the highest id.

    A range join would compare every point with every interval of the same key. Instead, a single
    sweep indexes the points, turning each interval into an index range. Ranges are split into
    aligned blocks, as in a segment tree, identical blocks are aggregated, and totals propagate
    down level by level. The cost is O(n) in the points and O(n log n) in the intervals.
    """
    events = _sweep_events(points, intervals)
    ranges = materialize(_to_point_ranges(events))
    max_length = ranges.agg(F.max(F.col("stop") - F.col("first"))).first()[0] or 0
    top_level = 0
    while max_length >> (top_level * _FANOUT_BITS) > 2 * _FANOUT:
        top_level += 1

    blocks = None
    for level in range(top_level, -1, -1):
        level_blocks = ranges.select(
            "key",
            F.explode(_blocks_in_range(level, is_top=level == top_level)).alias(
                "block"
            ),
            F.lit(1).alias("covering"),
            "latest",
        )
        if blocks is not None:
            children = _index_range(
                F.col("block") * _FANOUT, (F.col("block") + 1) * _FANOUT
            )
            level_blocks = level_blocks.unionByName(
                blocks.withColumn("block", F.explode(children))
            )
        blocks = level_blocks.groupBy("key", "block").agg(
            F.sum("covering").alias("covering"), F.max("latest").alias("latest")
        )

    indexed_points = events.filter(F.col("kind") == _POINT).withColumn(
        "block", F.col("points") - 1
    )
    return indexed_points.join(blocks, ["key", "block"], "left").select(
        "key",
        "id",
        "time",
        F.coalesce("covering", F.lit(0)).alias("covering"),
        F.col("latest.id").alias("interval_id"),
    )


def _sweep_events(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return point and boundary events with an inclusive running count of `points` per key."""
    start, end = F.col("start"), F.col("end")
    valid_intervals = intervals.filter(
        F.col("key").isNotNull() & (F.coalesce(end, start) >= start)
    )
    bounds = valid_intervals.select(
        "key",
        "id",
        F.stack(F.lit(2), start, F.lit(_OPENS), end, F.lit(_CLOSES)).alias(
            "time", "kind"
        ),
    )
    events = points.select(
        "key", "id", "time", F.lit(_POINT).alias("kind")
    ).unionByName(bounds)
    events = materialize(events.withColumn("never", F.col("time").isNull()))
    window = SkewAwareWindow.of(events, ["key"], ["never", "time", "kind", "id"])
    is_point = (F.col("kind") == _POINT).cast("int")
    return materialize(window.with_running_total("points", is_point).rows)


def _to_point_ranges(events: DataFrame) -> DataFrame:
    """Convert each interval to a half-open range of point indices, [`first`, `stop`)."""
    return (
        events.filter(F.col("kind") != _POINT)
        .groupBy("key", "id")
        .agg(
            F.min("points").alias("first"),
            F.max("points").alias("stop"),
            F.struct(F.min("time").alias("start"), "id").alias("latest"),
        )
        .filter(F.col("first") < F.col("stop"))
    )


def _index_range(first: Column, stop: Column) -> Column:
    return F.when(first < stop, F.sequence(first, stop - 1)).otherwise(F.array())


def _full_block_bounds(level: int) -> tuple[Column, Column]:
    bits = level * _FANOUT_BITS
    return F.shiftright(F.col("first") + (1 << bits) - 1, bits), F.shiftright(
        "stop", bits
    )


def _blocks_in_range(level: int, is_top: bool) -> Column:
    """Return the blocks at `level` inside the range that its higher-level blocks do not cover."""
    first, stop = _full_block_bounds(level)
    if is_top:
        return _index_range(first, stop)
    parent_first, parent_stop = _full_block_bounds(level + 1)
    boundary_blocks = F.concat(
        _index_range(first, parent_first * _FANOUT),
        _index_range(parent_stop * _FANOUT, stop),
    )
    return F.when(parent_first < parent_stop, boundary_blocks).otherwise(
        _index_range(first, stop)
    )
