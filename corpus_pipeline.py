"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Null text is treated as empty: the row is kept, its text stays null and it yields no tokens. Empty
input produces empty output. This module belongs to the package `assaylake.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.bpe import ByteLevelBpe
from assaylake.llm.decontamination import decontaminate
from assaylake.llm.jaccard import JaccardJoin
from assaylake.llm.pii import PersonalDataModel
from assaylake.llm.pii_examples import generate_synthetic_examples
from assaylake.llm.steps import checkpoint_step
from assaylake.llm.toxicity import ToxicityModel
from assaylake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the `labels` table and drop rows that score 0.5 or higher."""
    return ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels")).remove_toxic(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (5-word shingles, Jaccard >= 0.8).

    Exact duplicate rows are reduced to one. Rows with no words or a null id never match.
    """
    return JaccardJoin(words=5, similarity=0.8).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where 13-gram matches with `benchmark` cover at least 5% of the words."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars` if present, keeping all rows."""
    redacted_df = docs.withColumn(
        "text", PersonalDataModel.fit(generate_synthetic_examples(spark)).redact()
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", F.char_length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `token_ids`, `n_tokens` and the SHA-256 of its decoded tokens."""
    tokenizer = ByteLevelBpe.load(spark)
    return tokenizer.encode(docs).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("bigint"),
            "decoded_sha256": F.sha2(tokenizer.decode("token_ids"), 256),
        }
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir))
    return docs
