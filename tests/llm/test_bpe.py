"""Test that chunked BPE encoding matches whole-text encoding and decodes back to the input."""

import hashlib
import random
import sys

import numpy as np
import pytest

from assaylake.llm import queries
from assaylake.llm.bpe import ByteLevelBpe
from assaylake.session import create_small_dataframe
from tests.llm.brute_force import whole_text_tokenizer
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.support import assert_rows, run_sql, tuples

# Fragments that tokenize differently if a chunk boundary is misplaced.
EDGE_CASE_FRAGMENTS = "'s 'll 're ' s l a é 12 ! <|endoftext|> 語 \U0001f9ea".split()
EDGE_CASE_FRAGMENTS += [" ", "  ", "\n", "x" * 30]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return ByteLevelBpe.load(spark)


def assert_round_trip(tokenizer, encoded_df, rows) -> None:
    encode = whole_text_tokenizer().encode_ordinary
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert_rows(
        encoded_df.withColumn("decoded", tokenizer.decode("token_ids")), expected
    )


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(4, 3), (23, 8)])
def test_chunk_boundaries_do_not_affect_token_ids(
    tokenizer, corpus, chunk_chars, overlap
):
    rng = random.Random(chunk_chars)
    rows = [
        (size, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=size))) for size in range(90)
    ]
    assert_round_trip(
        tokenizer, tokenizer.encode(corpus(rows), chunk_chars, overlap), rows
    )


def test_round_trips_edge_cases_and_unicode(tokenizer, corpus):
    code_points = (
        code for code in range(0, sys.maxunicode, 37) if not 0xD800 <= code < 0xE000
    )
    rows = [
        *EDGE_CASE_ROWS,
        EDGE_CASE_ROWS[-1],
        (9, "".join(f"{chr(code)}'s" for code in code_points)),
    ]
    assert_round_trip(tokenizer, tokenizer.encode(corpus(rows)), rows)


def test_empty_input_returns_no_rows(tokenizer, corpus):
    assert_round_trip(tokenizer, tokenizer.encode(corpus([])), [])


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(spark, tokenizer):
    lead_byte_id = whole_text_tokenizer().encode_single_token(b"\xc3")
    token_ids_df = create_small_dataframe(
        spark, [([lead_byte_id],), (None,)], "ids array<int>"
    )
    assert_rows(token_ids_df.select(tokenizer.decode("ids")), [(b"\xc3",), (b"",)])
    with pytest.raises(Exception, match="not in the vocabulary"):
        create_small_dataframe(spark, [([None],)], "ids array<int>").select(
            tokenizer.decode("ids")
        ).collect()


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(spark, hospital):
    expected = []
    for doc_id, text in tuples(run_sql("SELECT doc_id, text FROM documents", hospital)):
        ids = np.array(whole_text_tokenizer().encode_ordinary(text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(queries.token_round_trip(spark, hospital), expected)
