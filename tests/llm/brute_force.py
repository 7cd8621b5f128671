"""Brute-force reference implementations of the corpus operators."""

import base64
import collections
import functools
import itertools
import os
import re
import string

import tiktoken

from assaylake.llm.bpe import MULTILINGUAL_RANKS, SPLIT_PATTERN

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@functools.cache
def whole_text_tokenizer() -> tiktoken.Encoding:
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS), "rb"
    ) as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def components(texts: dict, shingle_size: int, threshold_pct: int) -> list[tuple]:
    """Return (id, distinct shingle count, lowest id in its connected component) per document."""
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    roots = {doc_id: doc_id for doc_id in shingles}
    for (id_a, shingles_a), (id_b, shingles_b) in itertools.combinations(
        shingles.items(), 2
    ):
        sizes = len(shingles_a), len(shingles_b)
        if (
            shingles_a
            and roots[id_a] != roots[id_b]
            and 100 * min(sizes) >= threshold_pct * max(sizes)
        ):
            intersection_size = len(shingles_a & shingles_b)
            if 100 * intersection_size >= threshold_pct * (
                sum(sizes) - intersection_size
            ):
                min_id, max_id = sorted((roots[id_a], roots[id_b]))
                roots = {
                    doc_id: min_id if root == max_id else root
                    for doc_id, root in roots.items()
                }
    return [(doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in shingles]


def find_consecutive_runs(numbers: set[int]) -> list[dict]:
    """Return maximal runs of consecutive integers as half-open [start, end) ranges."""
    starts = sorted(number for number in numbers if number - 1 not in numbers)
    ends = sorted(number + 1 for number in numbers if number + 1 not in numbers)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def remove_repeated_spans(rows: list[tuple], min_length: int) -> list[tuple]:
    """Return (id, original byte count, removed spans, remaining bytes) per document."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    ngram_counts = collections.Counter(
        data[i : i + min_length]
        for _, data in encoded_docs
        for i in range(len(data) - min_length + 1)
    )
    result = []
    for doc_id, data in encoded_docs:
        repeat_starts = {
            i for i in range(len(data)) if ngram_counts[data[i : i + min_length]] > 1
        }
        removed_offsets = {
            i
            for run in find_consecutive_runs(repeat_starts)
            for i in range(run["start"], run["end"] + min_length - 1)
        }
        remaining_bytes = bytes(
            byte for i, byte in enumerate(data) if i not in removed_offsets
        )
        result.append(
            (doc_id, len(data), find_consecutive_runs(removed_offsets), remaining_bytes)
        )
    return result


def detect_contamination(
    rows: list[tuple], benchmark: list[tuple], ngram_size: int = 13
) -> list[tuple]:
    """Find word n-gram overlap between each document and the benchmark items.

    Returns (id, word count, matched word count, matched spans, item ids, contamination flag).
    """

    def split_words(text: str | None) -> tuple:
        lowercase_text = (text or "").translate(_ASCII_LOWER)
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text))

    ngram_index = collections.defaultdict(set)
    for item_id, text in benchmark:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1)) if words else ():
            ngram_index[words[start : start + ngram_size]].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    result = []
    for doc_id, text in rows:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                find_consecutive_runs(hit_positions),
                sorted_ids,
                is_contaminated,
            )
        )
    return result


def find_strict_pii(text: str) -> list[tuple]:
    """Return (entity type, start, end) for well-formed emails, IPs, card and phone numbers."""

    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char in string.digits]

    def is_valid_card(value: str) -> bool:
        weighted = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
        )

    pii_rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    )
    return [
        (entity_type, *match.span())
        for entity_type, pattern, is_valid in pii_rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
