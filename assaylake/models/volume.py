"""Daily test volume forecasts per site.

A forecast is the site's exponentially weighted level times a day-of-week seasonal factor. Per-site
seasonality is noisy, so it is shrunk towards the global profile. The model uses only aggregations,
and all sites are fitted at once.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.session import materialize

# Exponential decay factor per week, giving a half-life of about six weeks.
_WEEKLY_DECAY = 0.89

# Weight of the global weekday profile, in equivalent full weeks of a site's own data.
_PRIOR_WEEKS = 12.0


def forecast_volume(
    facts: DataFrame, start: datetime.date, horizon_days: int = 14
) -> DataFrame:
    """Return `forecast_tests` and `actual_tests` per site for `horizon_days` days from `start`.

    Only facts dated before `start` influence the forecast.
    """
    daily = materialize(
        facts.dropna(subset=["lab_site", "result_date"])
        .groupBy("lab_site", F.datediff("result_date", F.lit(start)).alias("day"))
        .agg(F.count("*").alias("tests"))
    )
    day_offset = F.explode(F.sequence("weekday", F.lit(horizon_days + 6), F.lit(7)))
    forecast = _forecast_by_weekday(daily.filter(F.col("day") < 0)).withColumn(
        "day", day_offset
    )
    return (
        forecast.filter(F.col("day") < horizon_days)
        .join(daily, ["lab_site", "day"], "left")
        .select(
            "lab_site",
            F.date_add(F.lit(start), "day").alias("forecast_date"),
            F.coalesce("tests", F.lit(0)).alias("actual_tests"),
            "forecast_tests",
        )
    )


def _forecast_by_weekday(history: DataFrame) -> DataFrame:
    """Forecast test counts per site and `weekday`, where 0 is the first forecast day."""
    day = F.col("day")
    window = Window.partitionBy("lab_site")
    weekday_totals = [
        F.sum(F.when(F.pmod(day, 7) == weekday, F.col("tests")).otherwise(0))
        for weekday in range(7)
    ]
    # Zero-fill missing days only within weeks that have data. Week-long reporting gaps, including
    # the gap after a record misdated to before the site opened, must not count as zero volume.
    daily = (
        history.groupBy("lab_site", F.floor((-day - 1) / 7).alias("weeks_ago"))
        .agg(
            F.min(F.min(day)).over(window).alias("first_day"),
            F.array(*weekday_totals).alias("week"),
        )
        .select("*", F.posexplode("week").alias("weekday", "tests"))
    )
    is_open = F.col("weekday") - 7 * (F.col("weeks_ago") + 1) >= F.col("first_day")
    weight = F.when(is_open, F.pow(_WEEKLY_DECAY, F.col("weeks_ago"))).otherwise(0.0)
    weekday_stats = daily.groupBy("lab_site", "weekday").agg(
        F.sum(weight * F.col("tests")).alias("total"), F.sum(weight).alias("weeks")
    )
    level = F.sum("total").over(window) / F.greatest(
        F.sum("weeks").over(window), F.lit(1.0)
    )
    weekday_stats = weekday_stats.withColumn("level", level)

    factor = F.try_divide(F.sum("total"), F.sum(F.col("level") * F.col("weeks")))
    seasonality = weekday_stats.groupBy("weekday").agg(
        F.coalesce(factor, F.lit(1.0)).alias("factor")
    )
    prior = _PRIOR_WEEKS * F.col("level") * F.col("factor")
    smoothed = (F.col("total") + prior) / (F.col("weeks") + _PRIOR_WEEKS)
    return weekday_stats.join(F.broadcast(seasonality), "weekday").select(
        "lab_site", "weekday", smoothed.alias("forecast_tests")
    )
