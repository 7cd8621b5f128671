"""Queries that run each corpus operator on the full tables in a data directory.

Large outputs, such as token ids and retained bytes, are reported as counts and SHA-256 digests,
so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.bpe import ByteLevelBpe, pack_token_ids
from assaylake.llm.decontamination import find_contamination
from assaylake.llm.jaccard import JaccardJoin
from assaylake.llm.licenses import scan_licenses
from assaylake.llm.neighbours import VectorIndex
from assaylake.llm.pii import PersonalDataModel
from assaylake.llm.pii_candidates import STRICT_KINDS
from assaylake.llm.pii_examples import generate_synthetic_examples
from assaylake.llm.repeats import remove_repeats
from assaylake.llm.sharding import SlotMapStore, assign_shards, record_size
from assaylake.llm.steps import text_or_empty
from assaylake.llm.toxicity import ToxicityModel
from assaylake.llm.url_examples import generate_synthetic_labels
from assaylake.llm.urls import UrlFilter
from assaylake.session import scratch_folder, create_small_dataframe
from assaylake.sources.tables import read_table

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = ByteLevelBpe.load(spark)
    return tokenizer.encode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(pack_token_ids("token_ids"), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    return JaccardJoin(words=3, similarity=0.9).components(
        read_table(spark, data_dir, "documents")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's high-confidence PII counts by kind, and all spans to redact."""

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    model = PersonalDataModel.fit(generate_synthetic_examples(spark))
    detections = read_table(spark, data_dir, "documents").select(
        "doc_id", model.find().alias("found")
    )
    certain_spans = F.filter("found", lambda span: span.certain)
    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in STRICT_KINDS),
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("found")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = ToxicityModel.fit(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = documents.select(
        "doc_id", is_held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matched items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all rows for the top 20 neighbours by inner product of every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position (`slot`) in one of 40 shards balanced by byte size."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    store = SlotMapStore(spark, scratch_folder(spark, "slot-map"))
    return assign_shards(records, store, shards=40, size=F.col("size")).select(
        "record.*",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and their most restrictive terms."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("licenses").cast("bigint").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "terms",
        F.array_max("matches.containment").alias("containment"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for exact substring deduplication with a 200-byte minimum."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest matching rule, falling back to the model."""
    rules = create_small_dataframe(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return UrlFilter.fit(generate_synthetic_labels(spark)).judge(
        read_table(spark, data_dir, "pages"), rules
    )
