import base64
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ridegain.llm import bpe
from tests.llm.made_up import collect_column, generate_prose, create_text_df
from tests.support import create_df


@pytest.fixture(scope="module")
def plain():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer()


@pytest.fixture(scope="module")
def in_tiny_pieces():
    return bpe.Tokenizer(piece_chars=2)


@settings(max_examples=300, deadline=None, database=None)
@given(st.text(" \n\t\r\x1c\x85\xa0　'stlre19é.!中😀", max_size=40))
def test_chunking_does_not_change_tokens(plain, in_tiny_pieces, text):
    assert in_tiny_pieces.encode(pa.array([text]))[0].as_py() == plain.encode_ordinary(
        text
    )


@pytest.mark.parametrize(
    "text",
    [
        "a" + " \n" * 900 + "b",
        "a." + "\n" * 1500,
        " " * 1001 + "word",
        "\n" * 1000 + "x",
    ],
)
def test_long_whitespace_encoding_matches_tiktoken(plain, in_tiny_pieces, text):
    assert in_tiny_pieces.encode(pa.array([text]))[0].as_py() == plain.encode_ordinary(
        text
    )


def test_round_trips_runs_too_long_for_tiktoken(tokenizer):
    long_texts = pa.array(["x" + " " * 1_500_000 + "y", "ab" * 750_000])
    assert tokenizer.decode(tokenizer.encode(long_texts)) == long_texts.cast(
        pa.binary()
    )


def test_round_trips_edge_case_texts(spark, plain, tokenizer):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "same",
        "same",
        "\x00😀\r\n",
        generate_prose(random.Random(0), 30_000),
    ]
    result = bpe.round_trip(
        create_text_df(spark, texts).selectExpr("*", "1 AS token_ids", "2 AS decoded"),
        tokenizer,
    )
    assert result.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert collect_column(result, "token_ids") == [
        plain.encode_ordinary(text or "") for text in texts
    ]
    assert collect_column(result, "decoded") == [
        (text or "").encode() for text in texts
    ]


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, plain, tokenizer):
    partial_char_ids = plain.encode_ordinary("😀")[:1]
    id_lists = [partial_char_ids, [], None, [1, None], [50_256], [-1]]
    decoded = bpe.decode(
        create_df(
            spark, "doc_id long, token_ids array<int>", list(enumerate(id_lists))
        ),
        tokenizer,
    )
    assert collect_column(decoded, "decoded") == [
        b"\xf0\x9f\x98",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_empty_table(spark, tokenizer):
    assert bpe.encode(create_text_df(spark, []), tokenizer).collect() == []
