"""Patient entity resolution: identify the patient ids that refer to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.names import folded_person
from assaylake.operators.fuzzy import find_fuzzy_pairs
from assaylake.operators.graph import connected_components, resolve_roots
from assaylake.operators.skew import lookup, tiled_join
from assaylake.schemas import SOURCE_ORDER
from assaylake.session import materialize

MAX_NAME_EDITS = 2


def find_duplicate_candidates(patients: DataFrame) -> DataFrame:
    """Find registration pairs with the same birth date and names within edit distance 2.

    Case and word order are ignored. Distinct names are matched first and then joined back to
    patients, so repeated names add no comparisons. A tiled join handles the skew caused by
    common names.
    """
    normalized_name = folded_person(F.col("full_name"))
    normalized_df = patients.select(
        "patient_id", "birth_date", normalized_name.alias("name")
    )
    valid_df = materialize(
        normalized_df.filter(F.col("birth_date").isNotNull() & (F.col("name") != ""))
    )
    name_counts = valid_df.groupBy("birth_date", "name").count()
    exact_matches = name_counts.filter(F.col("count") > 1).select(
        "birth_date", "name", F.col("name").alias("other"), F.lit(0).alias("distance")
    )
    matches = materialize(
        find_fuzzy_pairs(name_counts, ["birth_date"], MAX_NAME_EDITS).unionByName(
            exact_matches
        )
    )

    matched_df = lookup(
        valid_df, matches, ["birth_date", "name"], "inner", spread_by=["patient_id"]
    )
    other_df = valid_df.toDF("other_id", "birth_date", "other")
    pairs = tiled_join(other_df, materialize(matched_df), ["birth_date", "other"])
    ids = (F.col("patient_id"), F.col("other_id"))
    return pairs.filter((F.col("distance") > 0) | (ids[0] < ids[1])).select(
        F.least(*ids).alias("patient_a"),
        F.greatest(*ids).alias("patient_b"),
        "birth_date",
        F.col("distance").alias("name_distance"),
    )


def _resolve_merge_chains(patients: DataFrame) -> DataFrame:
    """Run `resolve_roots` on the merges, ignoring self-merges and merges into unknown ids."""
    merges = patients.filter(F.col("merged_into") != F.col("patient_id"))
    edges = lookup(
        merges.select(
            F.col("patient_id").alias("node"), F.col("merged_into").alias("target")
        ),
        patients.select(F.col("patient_id").alias("target")),
        ["target"],
        "left_semi",
        spread_by=["node"],
    )
    return resolve_roots(edges)


def resolve_merges(patients: DataFrame) -> DataFrame:
    """Map each registration to its surviving record, or set `in_cycle` if its merges loop."""
    roots = _resolve_merge_chains(patients)
    is_survivor = F.col("node").isNull()
    return patients.join(roots, F.col("patient_id") == F.col("node"), "left").select(
        "patient_id",
        F.when(is_survivor, F.col("patient_id"))
        .otherwise(F.col("root"))
        .alias("survivor_id"),
        F.when(is_survivor, 0).otherwise(F.col("hops")).cast("int").alias("hops"),
        (~is_survivor & F.col("root").isNull()).alias("in_cycle"),
    )


def apply_survivor_ids(
    silver: DataFrame, patients: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Replace each merged `patient_id` in `silver` with the id of the surviving record.

    Unknown ids and ids in a merge cycle are left unchanged. Pass `sample_from` to sample hot keys
    from another DataFrame when `silver` is expensive to compute.
    """
    survivors = _resolve_merge_chains(patients).select(
        F.col("node").alias("patient_id"), "root"
    )
    joined_df = lookup(
        silver,
        survivors,
        ["patient_id"],
        spread_by=["lab_result_id"],
        sample_from=sample_from,
    )
    return joined_df.withColumn("patient_id", F.coalesce("root", "patient_id")).drop(
        "root"
    )


def identity_clusters(typed_df: DataFrame) -> DataFrame:
    """Cluster the patient ids that share a result id or admission id in the typed feed.

    Patients that share an id are linked to the minimum patient id among them, which yields the
    same connected components as linking every pair.
    """
    valid_df = typed_df.filter(F.col("patient_id").isNotNull())
    join_keys = ["id_kind", "id"]
    identifiers = valid_df.unpivot(
        ["patient_id", *SOURCE_ORDER], ["lab_result_id", "admission_id"], *join_keys
    )
    identifiers = identifiers.filter(F.col("id").isNotNull())
    shared_ids = materialize(
        identifiers.groupBy(*join_keys)
        .agg(F.min("patient_id").alias("least"), F.max("patient_id").alias("greatest"))
        .filter(F.col("least") != F.col("greatest"))
    )
    edges = lookup(identifiers, shared_ids, join_keys, "inner", spread_by=SOURCE_ORDER)
    components = connected_components(edges.select("patient_id", "least"))
    roots = components.toDF("patient_id", "cluster_id")

    all_patients = (
        valid_df.select("patient_id").distinct().join(roots, "patient_id", "left")
    )
    members = all_patients.withColumn(
        "cluster_id", F.coalesce("cluster_id", "patient_id")
    )
    sizes = roots.groupBy("cluster_id").count()
    joined_df = lookup(
        members, sizes, ["cluster_id"], spread_by=["patient_id"], sample_from=roots
    )
    cluster_size = F.coalesce("count", F.lit(0)) + 1
    return joined_df.select(
        "patient_id", "cluster_id", cluster_size.alias("cluster_size")
    )
