"""Per-site turnaround effects, adjusted for test mix.

The model is ln(1 + minutes) = test effect + site effect, fitted by least squares. Facts are first
aggregated to sufficient statistics: a count and a sum per site and test. The test effects are then
eliminated and the site effects solved by conjugate gradient. Each iteration collects only a few
scalars to the driver, so this scales to high-cardinality sites and test name variants.

Preconditioning by each site's fact count keeps the weighted effects summing to zero within each
connected component of sites linked by shared tests, which makes the solution unique.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.skew import lookup
from assaylake.session import materialize

# The fit has converged when no site's mean residual, on the log scale, exceeds this.
TOLERANCE = 1e-12


def estimate_site_effects(facts: DataFrame) -> DataFrame:
    """Return each site's `tests` count and `slowness`, a turnaround multiplier (1 is typical)."""
    aggregates = _cells(facts)
    tests, residual, direction, matvec = map(
        F.col, ("tests", "residual", "direction", "pull")
    )
    sites = (
        aggregates.groupBy("lab_site")
        .agg(F.sum("facts").alias("tests"), F.sum("excess").alias("residual"))
        .withColumns({"effect": F.lit(0.0), "direction": residual / tests})
    )
    iterations = 0
    while True:
        sites = materialize(
            sites.join(_apply_normal_matrix(aggregates, sites), "lab_site")
        )
        totals = sites.agg(
            F.count("*").alias("sites"),
            F.max(F.abs(residual / tests)).alias("worst"),
            F.sum(residual * residual / tests).alias("error"),
            F.sum(direction * matvec).alias("curvature"),
            F.sum(residual * matvec / tests).alias("overlap"),
            F.sum(matvec * matvec / tests).alias("pull"),
        ).first()
        if not totals.sites or totals.worst <= TOLERANCE:
            return sites.select("lab_site", tests, F.exp("effect").alias("slowness"))
        if (iterations := iterations + 1) > 10 * totals.sites:
            raise ArithmeticError("The site effects did not converge")
        alpha = totals.error / totals.curvature
        beta = (alpha * totals.pull - totals.overlap) / totals.curvature
        next_residual = residual - alpha * matvec
        sites = sites.select(
            "lab_site",
            tests,
            next_residual.alias("residual"),
            (F.col("effect") + alpha * direction).alias("effect"),
            (next_residual / tests + beta * direction).alias("direction"),
        )


def _cells(facts: DataFrame) -> DataFrame:
    """Aggregate by site and test: fact count, `share` of the test and `excess` over its mean."""
    aggregates = materialize(
        facts.dropna(subset=["lab_site", "test_type"])
        .groupBy("lab_site", "test_type")
        .agg(
            F.count("*").alias("facts"),
            F.sum(F.log1p("turnaround_minutes")).alias("total"),
        )
    )
    test_totals = aggregates.groupBy("test_type").agg(
        F.sum("facts").alias("test_facts"), F.sum("total").alias("test_total")
    )
    share = F.col("facts") / F.col("test_facts")
    excess = F.col("total") - share * F.col("test_total")
    joined = lookup(aggregates, test_totals, ["test_type"], spread_by=["lab_site"])
    return materialize(joined.withColumns({"share": share, "excess": excess}))


def _apply_normal_matrix(aggregates: DataFrame, sites: DataFrame) -> DataFrame:
    """Multiply the normal-equations matrix by the search `direction`, returning `pull` per site."""
    directions = sites.select("lab_site", "direction")
    joined = lookup(aggregates, directions, ["lab_site"], spread_by=["test_type"])
    test_means = joined.groupBy("test_type").agg(
        F.sum(F.col("share") * F.col("direction")).alias("absorbed")
    )
    term = F.col("facts") * (F.col("direction") - F.col("absorbed"))
    return (
        joined.join(test_means, "test_type")
        .groupBy("lab_site")
        .agg(F.sum(term).alias("pull"))
    )
