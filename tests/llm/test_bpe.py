"""Tests for the BPE transducer (against tiktoken and naive pairwise merging) and the streaming decoder."""

import hashlib
import random
import struct
from itertools import product

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tellsign.llm import jobs
from tellsign.llm.bpe import codec_for, decode, load_vocabulary, tokenize
from tellsign.llm.transducer import Transducer, derive_merges
from tellsign.llm.utf8 import Utf8StreamDecoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_sample_data_dir

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
thorough_settings = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: packed(encoding.encode_ordinary(text or ""))


def packed(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def merge_by_rank(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    tokens = [bytes([byte]) for byte in piece]
    while True:
        pairs = [left + right for left, right in zip(tokens, tokens[1:])]
        if not (
            candidates := [
                (ranks[pair], index)
                for index, pair in enumerate(pairs)
                if pair in ranks
            ]
        ):
            return tokens
        index = min(candidates)[1]
        tokens[index : index + 2] = [pairs[index]]


@pytest.mark.parametrize("seed", range(12))
def test_transducer_matches_naive_bpe_with_random_merges_and_small_transition_table(
    seed,
):
    rng, ranks = random.Random(seed), dict(BYTE_RANKS)
    while len(ranks) < 256 + 14:
        tokens = merge_by_rank(bytes(rng.choices(b"ab", k=60)), ranks)
        index = rng.randrange(len(tokens) - 1)
        ranks[tokens[index] + tokens[index + 1]] = len(ranks)
    transducer = Transducer(ranks, derive_merges(ranks), max_transitions=25)
    for piece in (
        bytes(letters) for size in range(10) for letters in product(b"ab", repeat=size)
    ):
        assert transducer.encode(piece) == packed(
            [ranks[token] for token in merge_by_rank(piece, ranks)]
        )


@thorough_settings
@given(text=st.text() | st.text(" \n\t'stremlda019=-é字🙂\x1c\x85\xa0", max_size=80))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, text):
    token_ids = codec_for(vocabulary).encode(text.encode())
    assert token_ids == expected_ids(text)
    assert codec_for(vocabulary).decode(token_ids) == text


def test_transducer_emits_tokens_with_bounded_lookahead(vocabulary):
    transducer = Transducer(vocabulary.ranks, vocabulary.merges)
    codec = codec_for(vocabulary)
    for piece in (b"a" * 50_000, b"=" * 50_000, b"0" * 50_000, b"international" * 4000):
        emitted_ids = transducer.read(piece)[1]
        assert transducer.encode(piece).startswith(emitted_ids)
        assert len(piece) - len(codec.decode(emitted_ids)) < 300


@thorough_settings
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x90\xa0\xbf\xc2\xe0\xe5\xed\xf0\xf4\xff"))
    )
)
def test_chunked_utf8_decoding_matches_one_shot_decoding(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join(decoder.feed(bytes(chunk)) for chunk in chunks) + decoder.close()
    assert text == b"".join(map(bytes, chunks)).decode(errors="replace")


def test_stream_emits_character_on_its_last_token(vocabulary):
    token_chunks = [
        packed([vocabulary.ranks[bytes([byte])]]) for byte in "a🙂é".encode()
    ]
    assert list(codec_for(vocabulary).stream(token_chunks)) == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
        "é",
        "",
    ]
    assert list(codec_for(vocabulary).stream(token_chunks[:2])) == ["a", "", "\ufffd"]
    with pytest.raises(IndexError):
        codec_for(vocabulary).decode(packed([len(vocabulary.ranks)]))


def test_derive_merges_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="256 bytes"):
        derive_merges({b"a": 0})
    with pytest.raises(ValueError, match="ranks before"):
        derive_merges(BYTE_RANKS | {b"abc": 256, b"ab": 257})


def test_token_digests_job_matches_tiktoken(spark, expected_ids):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        token_ids = expected_ids(text)
        return (
            doc_id,
            len(token_ids) // 4,
            *(hashlib.sha256(x).hexdigest() for x in (token_ids, text.encode())),
        )

    expected = [
        build_expected_row(row["doc_id"], row["text"])
        for row in load_sample_rows("sf0.01")
    ]
    assert_rows(jobs.token_digests(spark, get_sample_data_dir("sf0.01")), expected)


def test_tokenize_round_trips_edge_case_rows(spark, vocabulary, expected_ids):
    rows = [*EDGE_CASE_ROWS, (10, "<|endoftext|>")]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "token_ids", F.lit("old")
    )
    tokenized_df = tokenize(docs_df, vocabulary)
    assert tokenized_df.columns == [*docs_df.columns, "n_tokens"]
    assert_rows(
        tokenized_df.select(
            "doc_id", "token_ids", decode(F.col("token_ids"), vocabulary)
        ),
        [(doc_id, expected_ids(text), text or "") for doc_id, text, *_ in rows],
    )
    assert tokenize(documents(spark, []), vocabulary).toArrow().num_rows == 0
