"""Command-line entry points for scheduled corpus jobs. They read Parquet and write Parquet or models.

The `target` directory must not already exist. This is checked before any processing starts.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from assaylake import cli
from assaylake.llm import decontamination, licenses, repeats, sharding
from assaylake.llm.bpe import ByteLevelBpe
from assaylake.llm.jaccard import JaccardJoin
from assaylake.llm.model_files import load_model, require_path_absent, save_model
from assaylake.llm.neighbours import VectorIndex
from assaylake.llm.pii import PersonalDataModel
from assaylake.llm.pii_examples import generate_synthetic_examples
from assaylake.llm.steps import use_small_batches
from assaylake.llm.toxicity import ToxicityModel
from assaylake.llm.url_examples import generate_synthetic_labels
from assaylake.llm.urls import UrlFilter


def _prepare_job(spark: SparkSession, target: str) -> None:
    require_path_absent(spark, target)
    use_small_batches(spark)


def train_toxicity(
    spark: SparkSession, source: str, labels: str, target: str, pairing: float = 1.0
) -> None:
    """Train a toxicity model on the documents labelled as toxic or non-toxic in LABELS."""
    _prepare_job(spark, target)
    input_dfs = map(spark.read.parquet, (source, labels))
    save_model(spark, ToxicityModel.fit(*input_dfs, pairing=pairing), target)


def drop_toxic(
    spark: SparkSession, source: str, model: str, target: str, threshold: float = 0.5
) -> None:
    """Keep the documents that a saved toxicity model scores below the threshold."""
    _prepare_job(spark, target)
    toxicity_model = load_model(spark, ToxicityModel, model)
    toxicity_model.remove_toxic(spark.read.parquet(source), threshold).write.parquet(
        target
    )


def deduplicate(
    spark: SparkSession,
    source: str,
    target: str,
    words: int = 5,
    similarity: float = 0.8,
) -> None:
    """Keep one document from each cluster of near-duplicates."""
    _prepare_job(spark, target)
    JaccardJoin(words, similarity).deduplicate(
        spark.read.parquet(source)
    ).write.parquet(target)


def link_similar(
    spark: SparkSession,
    source: str,
    target: str,
    words: int = 5,
    similarity: float = 0.8,
) -> None:
    """Write all pairs of similar texts to TARGET/pairs and their documents to TARGET/members."""
    _prepare_job(spark, target)
    links = JaccardJoin(words, similarity).links(spark.read.parquet(source))
    links.pairs.write.parquet(f"{target}/pairs")
    links.members.write.parquet(f"{target}/members")


def decontaminate(
    spark: SparkSession,
    source: str,
    benchmark: str,
    target: str,
    window: int = 13,
    min_percent: int = 5,
) -> None:
    """Remove the documents whose word overlap with a benchmark reaches the threshold."""
    _prepare_job(spark, target)
    input_dfs = map(spark.read.parquet, (source, benchmark))
    decontamination.decontaminate(*input_dfs, window, min_percent).write.parquet(target)


def train_personal_data(
    spark: SparkSession,
    target: str,
    labelled: str | None = None,
    precision: float = 0.98,
) -> None:
    """Train a PII model on labelled spans, or on synthetic sentences by default."""
    _prepare_job(spark, target)
    examples = (
        spark.read.parquet(labelled) if labelled else generate_synthetic_examples(spark)
    )
    save_model(spark, PersonalDataModel.fit(examples, precision), target)


def redact(spark: SparkSession, source: str, model: str, target: str) -> None:
    """Replace PII in the text column with its entity type. Other columns are unchanged."""
    _prepare_job(spark, target)
    redacted_text = load_model(spark, PersonalDataModel, model).redact()
    spark.read.parquet(source).withColumn("text", redacted_text).write.parquet(target)


def remove_repeats(
    spark: SparkSession, source: str, target: str, min_bytes: int = 200
) -> None:
    """Remove long duplicated byte sequences from each text."""
    _prepare_job(spark, target)
    repeats.remove_repeats(spark.read.parquet(source), min_bytes).write.parquet(target)


def scan_licenses(
    spark: SparkSession, source: str, target: str, min_containment: float = 0.85
) -> None:
    """Detect the licenses that each document names or quotes."""
    _prepare_job(spark, target)
    matches = licenses.scan_licenses(
        spark.read.parquet(source), min_containment=min_containment
    )
    matches.write.parquet(target)


def train_url_filter(
    spark: SparkSession, target: str, labelled: str | None = None
) -> None:
    """Train a URL classifier on labelled URLs, or on the built-in synthetic dataset by default."""
    _prepare_job(spark, target)
    examples = (
        spark.read.parquet(labelled) if labelled else generate_synthetic_labels(spark)
    )
    save_model(spark, UrlFilter.fit(examples), target)


def judge_urls(
    spark: SparkSession, pages: str, rules: str, model: str, target: str
) -> None:
    """Allow or block each page by its longest matching rule, falling back to a saved model."""
    _prepare_job(spark, target)
    input_dfs = map(spark.read.parquet, (pages, rules))
    load_model(spark, UrlFilter, model).judge(*input_dfs).write.parquet(target)


def index_vectors(
    spark: SparkSession, embeddings: str, target: str, projections: int = 16
) -> None:
    """Build an inner-product search index over the embeddings."""
    _prepare_job(spark, target)
    save_model(
        spark, VectorIndex.build(spark.read.parquet(embeddings), projections), target
    )


def search_vectors(
    spark: SparkSession,
    queries: str,
    index: str,
    target: str,
    neighbours: int = 20,
    confidence: float = 0.98,
) -> None:
    """Find each query's nearest neighbours in a saved index."""
    _prepare_job(spark, target)
    vector_index = load_model(spark, VectorIndex, index)
    vector_index.search(
        spark.read.parquet(queries), neighbours, confidence
    ).write.parquet(target)


def tokenize(
    spark: SparkSession, source: str, target: str, ranks: str | None = None
) -> None:
    """Encode documents as token IDs using a BPE rank file, by default from $TOKENIZER_DIR."""
    _prepare_job(spark, target)
    ByteLevelBpe.load(spark, ranks).encode(spark.read.parquet(source)).write.parquet(
        target
    )


def shard(
    spark: SparkSession, source: str, slot_maps: str, target: str, shards: int = 40
) -> None:
    """Write shards of similar byte size, using an updated copy of the latest map in SLOT_MAPS."""
    _prepare_job(spark, target)
    store = sharding.SlotMapStore(spark, slot_maps)
    sharding.write_shards(
        sharding.assign_shards(spark.read.parquet(source), store, shards), target
    )


COMMANDS = (
    train_toxicity,
    drop_toxic,
    deduplicate,
    link_similar,
    decontaminate,
    train_personal_data,
    redact,
    remove_repeats,
    scan_licenses,
    train_url_filter,
    judge_urls,
    index_vectors,
    search_vectors,
    tokenize,
    shard,
)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one corpus job. Return 0 on success, or 1 if the model is missing or the target exists."""
    return cli.main(arguments, cli.build_parser(COMMANDS, "assaylake.llm"))
