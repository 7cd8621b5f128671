"""Byte-level BPE encoding and decoding, with long texts distributed as overlapping chunks.

A long text is split into chunks that are pre-tokenized independently. A chunk may start in the
middle of a piece (pre-token), so its first boundaries can be wrong. The split pattern has no
lookbehind, so adjacent chunks agree from their first shared boundary, or seam, onward. Each chunk
encodes the pieces between its two seams, giving the same ids as encoding the whole text at once.
"""

import base64
import os
import sys
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.llm.arrays import (
    batch_slices,
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    list_array,
    list_sizes,
    read_ahead,
)
from assaylake.llm.steps import KEY_TYPE, keyed_texts

# Matches contractions, then runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Maximum lookahead of the pattern. Boundaries closer than this to a chunk's end are unreliable.
_LOOKAHEAD = 2
_PIECE_CACHE_SIZE = 160_000
_MAX_CACHED_PIECE_LENGTH = 64
_DECODE_BATCH_SIZE = 256


def _unsupported_characters() -> np.ndarray:
    """Return letter and digit code points that tiktoken's older Unicode data treats as symbols."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    regex_chars = "".join(
        regex.findall(r"[\p{L}\p{N}]+", code_points.tobytes().decode("utf-32-le"))
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    encoding = tiktoken.Encoding(
        "letters",
        pat_str=r"[\p{L}\p{N}]",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    tiktoken_chars = bytes(encoding.encode_ordinary(regex_chars)).decode()
    return np.array(sorted(map(ord, set(regex_chars) - set(tiktoken_chars))), np.int64)


class _Splitter:
    """Pre-tokenizer that splits a text into the matches of `SPLIT_PATTERN`."""

    def __init__(self, vocabulary: dict):
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._too_new = np.zeros(sys.maxunicode + 1, bool)
        self._too_new[vocabulary["too_new"]] = True

    def __call__(self, text: str) -> list[str]:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        is_unsupported = self._too_new.take(code_points)
        if not is_unsupported.any():
            return self._pattern.findall(text, concurrent=False)
        masked_text = (
            np.where(is_unsupported, np.uint32(ord("?")), code_points)
            .tobytes()
            .decode("utf-32-le")
        )
        return _split_at_boundaries(
            text, accumulate(map(len, self._pattern.findall(masked_text)), initial=0)
        )


class _PieceEncoder(dict):
    """Mapping from piece to packed token ids that caches recently seen short pieces."""

    def __init__(self, vocabulary: dict):
        self._merges = tiktoken.Encoding(
            "pieces",
            pat_str=r"(?s).+",
            mergeable_ranks=vocabulary["ranks"],
            special_tokens={},
        )

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", self._merges.encode_ordinary(piece)).tobytes()
        if len(self) >= _PIECE_CACHE_SIZE:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed

    def encode(self, piece_lists: Iterable[list[str]]) -> pa.Array:
        packed = [b"".join(map(self.__getitem__, pieces)) for pieces in piece_lists]
        sizes = np.array([len(ids) // 4 for ids in packed], np.int64)
        return list_array(np.frombuffer(b"".join(packed), np.int32), sizes)


def _split_at_boundaries(text: str, boundaries: Iterable[int]) -> list[str]:
    return [text[start:end] for start, end in pairwise(boundaries)]


class ByteLevelBpe:
    """BPE tokenizer defined by merge ranks. Token ids match tiktoken, without special tokens."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        vocabulary = {"ranks": ranks, "too_new": _unsupported_characters()}
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "ByteLevelBpe":
        """Read a `.tiktoken` rank file, by default the multilingual one in `$TOKENIZER_DIR`."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            spark, {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    def encode(
        self, documents: DataFrame, chunk_chars: int = 32_768, overlap: int = 256
    ) -> DataFrame:
        """Return `doc_id` and `token_ids` for every row, including duplicates and null ids.

        A null or empty text yields no tokens. Texts that fit in one chunk are encoded map-side;
        only longer ones are shuffled. The token ids do not depend on `chunk_chars` or `overlap`.
        """
        if not _LOOKAHEAD < overlap < chunk_chars:
            raise ValueError(f"overlap must be over {_LOOKAHEAD} and under chunk_chars")
        texts = keyed_texts(documents)
        is_long = F.char_length("text") > chunk_chars + overlap
        chunks = _overlapping_chunks(texts.filter(is_long), chunk_chars, overlap)
        segments = _stitch_chunks(
            _pre_tokenise(chunks, self._vocabulary, chunk_chars, overlap)
        )
        encoded_df = _encode_segments(segments, self._vocabulary, chunk_chars)
        sorted_segments = F.sort_array(F.collect_list(F.struct("stretch", "token_ids")))
        merged_df = encoded_df.groupBy("key", "copies").agg(
            F.flatten(sorted_segments["token_ids"]).alias("ids")
        )
        long_df = merged_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        )
        short_df = _encode_unchunked(texts.filter(~is_long), self._vocabulary)
        return short_df.union(long_df.select("key.doc_id", "ids"))

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to concatenated raw bytes. A token may hold part of a character.

        A null list decodes to empty bytes. A null or unknown id raises an error.
        """
        vocabulary = self._vocabulary

        @F.arrow_udf("binary")
        def concatenate(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            id_to_token = {
                rank: token for token, rank in vocabulary.value["ranks"].items()
            }
            table = pa.array(
                [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
                pa.binary(),
            )
            for id_lists in columns:
                for start in range(0, len(id_lists), _DECODE_BATCH_SIZE):
                    yield _token_bytes(table, id_lists.slice(start, _DECODE_BATCH_SIZE))

        return concatenate(token_ids)


def _token_bytes(table: pa.Array, id_lists: pa.Array) -> pa.Array:
    tokens = table.take(id_lists.flatten())
    if tokens.null_count:
        raise ValueError("Some token ids are null or not in the vocabulary")
    data, token_offsets = flatten_bytes(tokens)
    return binary_array(data, token_offsets[sizes_to_offsets(list_sizes(id_lists))])


def pack_token_ids(token_ids: Column | str) -> Column:
    """Serialize token ids as little-endian unsigned 32-bit integers, the token file format."""

    @F.arrow_udf("binary")
    def pack(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in columns:
            ids = id_lists.flatten().to_numpy().astype("<i4", copy=False)
            yield binary_array(
                ids.view(np.uint8), 4 * sizes_to_offsets(list_sizes(id_lists))
            )

    return pack(token_ids)


def _overlapping_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split texts into numbered chunks, shuffled across tasks; `copies` counts duplicate rows."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches):
            chunks = [
                (row_index, chunk_index, text[start : start + chunk_chars + overlap])
                for row_index, text in enumerate(batch["text"].to_pylist())
                for chunk_index, start in enumerate(
                    range(0, len(text) - overlap, chunk_chars)
                )
            ]
            row_indices, chunk_indices, chunk_texts = zip(*chunks)
            columns = [
                batch["key"].take(list(row_indices)),
                pa.array(chunk_indices, pa.int32()),
                list(chunk_texts),
            ]
            yield pa.record_batch(columns, ["key", "chunk", "text"])

    chunks = texts.mapInArrow(
        split_into_chunks, f"key {KEY_TYPE}, chunk int, text string"
    )
    return chunks.groupBy("key", "chunk", "text").agg(F.count("*").alias("copies"))


def _pre_tokenise(
    chunks: DataFrame, vocabulary: Broadcast, chunk_chars: int, overlap: int
) -> DataFrame:
    """Add each chunk's piece `lengths` and the boundaries in its `head` and `tail` overlaps."""

    def find_boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = _Splitter(vocabulary.value)
        for batch in batch_slices(batches):
            new_columns = {"lengths": [], "head": [], "tail": []}
            for text in batch["text"].to_pylist():
                lengths = np.fromiter(map(len, splitter(text)), np.int64)
                offsets = sizes_to_offsets(lengths)
                is_valid_tail = (offsets >= chunk_chars) & (
                    offsets <= len(text) - _LOOKAHEAD
                )
                new_columns["lengths"].append(lengths)
                new_columns["head"].append(offsets[offsets <= overlap])
                new_columns["tail"].append(offsets[is_valid_tail] - chunk_chars)
            for name, lists in new_columns.items():
                values = np.concatenate(lists).astype(np.int32)
                batch = batch.append_column(
                    name, list_array(values, list(map(len, lists)))
                )
            yield batch

    new_fields = "lengths array<int>, head array<int>, tail array<int>"
    return chunks.mapInArrow(
        find_boundaries,
        f"key {KEY_TYPE}, chunk int, text string, copies long, {new_fields}",
    )


def _stitch_chunks(chunks: DataFrame) -> DataFrame:
    """Return one row per segment between seams, with its `chunks` and `begins`/`ends` offsets.

    A seam is the first boundary shared by two adjacent chunks, as an offset into the later one.
    If a piece spans their entire overlap, there is no seam and both chunks stay in one segment.
    """
    window = Window.partitionBy("key").orderBy("chunk")
    shared_offsets = F.array_intersect(F.lag("tail").over(window), "head")
    seams = chunks.withColumn(
        "seam", F.when(F.col("chunk") == 0, 0).otherwise(F.array_min(shared_offsets))
    )
    seams = seams.withColumns(
        {
            "next_seam": F.lead("seam").over(window),
            "stretch": F.count("seam").over(window),
        }
    )
    segments = seams.groupBy("key", "copies", "stretch").agg(
        F.sort_array(F.collect_list(F.struct("chunk", "text", "lengths"))).alias(
            "chunks"
        ),
        F.max("seam").alias("begins"),
        F.max("next_seam").alias("ends"),
    )
    return segments.repartition("key", "stretch")


def _encode_segments(
    segments: DataFrame, vocabulary: Broadcast, chunk_chars: int
) -> DataFrame:
    def split_segment(segment: dict, splitter: _Splitter) -> list[str]:
        *leading_chunks, last_chunk = segment["chunks"]
        text = (
            "".join(chunk["text"][:chunk_chars] for chunk in leading_chunks)
            + last_chunk["text"]
        )
        start, end = segment["begins"], len(text)
        if segment["ends"] is not None:
            end = len(segment["chunks"]) * chunk_chars + segment["ends"]
        if leading_chunks:
            boundaries = accumulate(map(len, splitter(text[start:])), initial=start)
        else:
            boundaries = accumulate(last_chunk["lengths"], initial=0)
        return _split_at_boundaries(
            text, (offset for offset in boundaries if start <= offset <= end)
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = _Splitter(vocabulary.value)
        encoder = _PieceEncoder(vocabulary.value)
        for batch in read_ahead(batches):
            for row_index in range(len(batch)):
                row = batch.slice(row_index, 1)
                ids = encoder.encode(
                    split_segment(segment, splitter) for segment in row.to_pylist()
                )
                yield row.select(["key", "copies", "stretch"]).append_column(
                    "token_ids", ids
                )

    return segments.mapInArrow(
        encode, f"key {KEY_TYPE}, copies bigint, stretch bigint, token_ids array<int>"
    )


def _encode_unchunked(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = _Splitter(vocabulary.value)
        encoder = _PieceEncoder(vocabulary.value)
        for batch in batch_slices(batches):
            ids = encoder.encode(map(splitter, batch["text"].to_pylist()))
            yield batch.select(["doc_id"]).append_column("token_ids", ids)

    return texts.select("key.doc_id", "text").mapInArrow(
        encode, "doc_id bigint, token_ids array<int>"
    )
