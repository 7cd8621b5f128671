"""Detect and redact PII by scoring high-recall candidate spans with boosted trees.

Addresses and numbers that match a strict, validated format are always reported as `certain`. In
addition, loose patterns generate overlapping candidates, boosted trees score each on its format
and context, and a per-kind threshold, calibrated on held-out sentences, selects which to redact.
All of this runs map-side, so the corpus is never shuffled.
"""

import dataclasses
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.arrays import batch_slices, text_slices
from assaylake.llm.boosting import BoostedTrees
from assaylake.llm.pii_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    candidates,
    find_strict_spans,
    extract_features,
)
from assaylake.llm.steps import use_small_batches, text_or_empty

_FINDINGS_TYPE = (
    "array<struct<kind: string, start: int, end: int, score: double, certain: boolean>>"
)
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "score": pa.float64(),
        "certain": pa.bool_(),
    }
)
_TRAINING_ARROW_SCHEMA = pa.schema(
    {
        "draw": pa.int64(),
        "kind": pa.string(),
        "features": pa.list_(pa.float64()),
        "real": pa.bool_(),
    }
)
_SCORING_BATCH_SIZE = 4_096


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    certain: bool


@dataclasses.dataclass(frozen=True)
class PersonalDataModel:
    """Boosted trees that score candidate spans, with a redaction threshold per PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, labelled: DataFrame, precision: float = 0.98, max_candidates: int = 100_000
    ) -> "PersonalDataModel":
        """Train on rows of `text` and ground-truth `spans`, each with `kind`, `start` and `end`.

        At most `max_candidates` candidates are used, from texts sampled by hash. A quarter of the
        texts is held out to calibrate each kind's threshold for maximum recall at `precision`. A
        kind that never reaches that precision is detected only by the strict patterns.
        """
        use_small_batches(labelled.sparkSession)
        candidates_df = _build_training_rows(labelled).orderBy(
            *_TRAINING_ARROW_SCHEMA.names
        )
        table = candidates_df.limit(max_candidates).toArrow()
        held_out = table["draw"].to_numpy() % 4 == 0
        if held_out.all():
            raise ValueError("The labelled texts hold too few candidates to learn from")
        features = np.array(table["features"].to_pylist())
        labels = table["real"].to_numpy()
        kinds = table["kind"].to_numpy()
        trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
        holdout_masks = {kind: held_out & (kinds == kind) for kind in KINDS}
        thresholds = {
            kind: _calibrate_threshold(
                trees.probabilities(features[mask]), labels[mask], precision
            )
            for kind, mask in holdout_masks.items()
        }
        return cls(trees, thresholds)

    def find(self, text: Column | str = "text") -> Column:
        """Return the PII spans in the full text, sorted by kind and then start offset.

        Offsets are code points, end exclusive. Strict matches of different kinds may overlap.
        Model-scored spans never overlap another span: the higher score wins, then the longer span,
        then the earlier one. Null or empty text has no spans.
        """

        @F.arrow_udf(_FINDINGS_TYPE)
        def personal_data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_slices(batches):
                findings = [[] for _ in range(len(texts))]
                for row in np.flatnonzero(_may_contain_pii(texts)):
                    findings[row] = self._findings(texts[row].as_py())
                yield pa.array(findings, pa.list_(_FINDING_ARROW_TYPE))

        return personal_data(text)

    def redact(self, text: Column | str = "text") -> Column:
        """Replace each span detected by `find` with a placeholder for its kind, such as `[EMAIL]`.

        Overlapping spans are merged and take the kind of the first. Nulls are preserved.
        """

        @F.arrow_udf("string")
        def redacted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_slices(batches):
                needs_scan = _may_contain_pii(texts)
                masked = [
                    _mask_findings(doc, self._findings(doc))
                    for doc in texts.filter(needs_scan).to_pylist()
                ]
                yield pc.replace_with_mask(
                    texts, needs_scan, pa.array(masked, texts.type)
                )

        return redacted(text)

    def _findings(self, text: str) -> list[Finding]:
        findings = [Finding(*span, 1.0, True) for span in find_strict_spans(text)]
        covered = np.zeros(len(text), bool)
        for finding in findings:
            covered[finding.start : finding.end] = True
        ranked_findings = sorted(
            self._accepted(text), key=lambda x: (-x.score, x.start - x.end, x.start)
        )
        for finding in ranked_findings:
            if not covered[finding.start : finding.end].any():
                covered[finding.start : finding.end] = True
                findings.append(finding)
        return sorted(findings, key=lambda x: (KINDS.index(x.kind), x.start))

    def _accepted(self, text: str) -> Iterator[Finding]:
        candidate_spans = candidates(text)
        while spans := list(islice(candidate_spans, _SCORING_BATCH_SIZE)):
            scores = self.trees.probabilities(
                np.array([extract_features(text, span) for span in spans])
            )
            for span, score in zip(spans, scores.tolist()):
                if score >= self.thresholds[span.kind]:
                    yield Finding(*span, score, False)


def _may_contain_pii(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False)


def _mask_findings(text: str, findings: list[Finding]) -> str:
    segments, cursor = [], 0
    for finding in sorted(findings, key=lambda x: (x.start, -x.end)):
        if finding.start >= cursor:
            segments += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join(segments) + text[cursor:]


def _build_training_rows(labelled: DataFrame) -> DataFrame:
    """Return each candidate's features, labelled by exact match against the ground-truth spans."""

    def label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches):
            rows = []
            for example in batch.to_pylist():
                true_spans = {
                    (x["kind"], x["start"], x["end"]) for x in example["spans"] or ()
                }
                for span in candidates(example["text"]):
                    features = list(map(float, extract_features(example["text"], span)))
                    rows.append(
                        (example["draw"], span.kind, features, span in true_spans)
                    )
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_TRAINING_ARROW_SCHEMA))
            )

    df = labelled.select(
        text_or_empty().alias("text"),
        F.array_compact("spans").alias("spans"),
        F.xxhash64("text").alias("draw"),
    )
    return df.mapInArrow(
        label_candidates,
        "draw bigint, kind string, features array<double>, real boolean",
    )


def _calibrate_threshold(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the threshold with the highest recall at `precision`, midway between two scores."""
    order = np.argsort(-scores, kind="stable")
    scores = np.append(scores[order], 0.0)
    true_positives = np.cumsum(labels[order])
    is_boundary = scores[:-1] > scores[1:]
    valid_idx = np.flatnonzero(
        is_boundary & (true_positives >= precision * np.arange(1, len(order) + 1))
    )
    if not len(valid_idx):
        return float("inf")
    best_idx = valid_idx[np.argmax(true_positives[valid_idx])]
    return float(scores[best_idx] + scores[best_idx + 1]) / 2
