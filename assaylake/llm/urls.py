"""URL filtering with explicit allow/block rules and a classifier as the fallback.

The model is a logistic regression on hashed character n-grams of host and path. It is trained on
a small labelled table and generalises to URLs that no rule covers.
"""

import dataclasses
import math
import string

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.steps import checkpoint_step
from assaylake.operators.skew import lookup

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)
_URLS_PER_TASK = 100_000


@dataclasses.dataclass(frozen=True)
class UrlFilter:
    """A trained classifier that blocks URLs scoring at or above `threshold`."""

    model: PipelineModel
    threshold: float = 0.5

    @classmethod
    def fit(
        cls, labelled: DataFrame, num_features: int = 1 << 16, reg_param: float = 0.005
    ) -> "UrlFilter":
        """Train on rows with a `url` and a `blocked` label of 0 or 1. Both classes are required."""
        train_df = labelled.select(
            "url", F.col("blocked").cast("double").alias("label")
        ).dropna()
        train_df = train_df.filter("label IN (0, 1)")
        class_counts = dict(train_df.groupBy("label").count().collect())
        if len(class_counts) < 2:
            raise ValueError("The labelled URLs must include blocked and allowed ones")
        # Each task returns a full gradient per iteration, so use few partitions for a small table.
        partitioned = train_df.repartition(
            math.ceil(sum(class_counts.values()) / _URLS_PER_TASK)
        )
        hashing_tf = HashingTF(
            inputCol="grams",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        )
        lr = LogisticRegression(regParam=reg_param, elasticNetParam=0.5, maxIter=25)
        return cls(
            Pipeline(stages=[hashing_tf, lr]).fit(
                _with_ngrams(_parse_urls(partitioned))
            )
        )

    def judge(self, pages: DataFrame, rules: DataFrame) -> DataFrame:
        """Return each page's `page_id`, `host`, `path`, matched `rule`, `verdict` and `score`.

        The host follows the first `://` and is ASCII-lowercased; the path runs from there to `?`
        or `#`. A null URL, or one without `://`, is scored by the model with an empty host and path.

        `rules` has `verdict` (allow or block), `host` and `path`. A rule matches its host and all
        subdomains by path prefix. The longest rule takes precedence, then the longer host, then
        block over allow. A null path is treated as empty; other incomplete rules are ignored.
        Returns one row per row of `pages`, including duplicates and rows with a null id.
        """
        parsed = _parse_urls(pages.select("page_id", "url")).drop("url")
        host_rules = _match_host_rules(parsed.select("host").distinct(), rules)
        with_rules = lookup(parsed, host_rules, ["host"], spread_by=["page_id", "path"])
        scored = self.model.transform(_with_ngrams(with_rules))
        best_rule = F.array_max(
            F.filter("rules", lambda rule: F.startswith("path", rule["path"]))
        )
        score = vector_to_array(F.col("probability"))[1]
        model_verdict = F.when(score >= self.threshold, "block").otherwise("allow")
        return scored.select(
            "page_id",
            "host",
            "path",
            F.concat(best_rule["domain"], best_rule["path"]).alias("rule"),
            F.coalesce(best_rule["verdict"], model_verdict).alias("verdict"),
            score.alias("score"),
        )


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_urls(df: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return df.withColumns({"host": _ascii_lower(host), "path": path})


def _with_ngrams(df: DataFrame) -> DataFrame:
    """Add character n-grams, after collapsing digit runs to `0` and separator runs to `.`."""
    url = F.lower(F.concat(F.lit("."), "host", F.lit("/"), "path", F.lit("/")))
    cleaned = F.regexp_replace(F.regexp_replace(url, "[0-9]+", "0"), r"[^\p{L}0]+", ".")
    ngrams = (
        F.regexp_extract_all(cleaned, F.lit(f"(?=(.{{{n}}}))"), 1) for n in _NGRAM_SIZES
    )
    return df.withColumn("grams", F.concat(*ngrams))


def _match_host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matched host with its `rules`, as structs that sort by precedence."""
    domain = _ascii_lower("host")
    path = F.coalesce("path", F.lit(""))
    rule = F.struct(
        F.length(F.concat(domain, path)).alias("length"),
        F.length(domain).alias("domain_length"),
        "verdict",
        domain.alias("domain"),
        path.alias("path"),
    )
    valid_rules = rules.filter(
        F.col("verdict").isin("allow", "block") & (F.col("host") != "")
    )
    valid_rules = valid_rules.select(domain.alias("domain"), rule.alias("rule"))
    max_depth = valid_rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    depths = F.sequence(F.lit(1), F.lit(max_depth))
    suffixes = F.transform(
        depths,
        lambda depth: F.call_function("substring_index", "host", F.lit("."), -depth),
    )
    host_suffixes = hosts.select(
        "host", F.explode(F.array_distinct(suffixes)).alias("domain")
    )
    matched = lookup(
        host_suffixes, valid_rules, ["domain"], "inner", spread_by=["host"]
    )
    return checkpoint_step(
        matched.groupBy("host").agg(F.collect_set("rule").alias("rules"))
    )
