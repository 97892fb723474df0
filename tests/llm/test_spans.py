import random
import re
from itertools import pairwise

from pyspark.sql import functions as F

from ridegain.llm.spans import (
    CHUNK_CHARS,
    CONTEXT_CHARS,
    split_into_chunks,
    mask_spans,
    find_matches,
)
from tests.llm.made_up import collect_column, create_text_df

TEXT_LENGTHS = [
    0,
    1,
    *(
        num_chunks * CHUNK_CHARS + offset
        for num_chunks in (1, 2, 5)
        for offset in (-1, 0, 1)
    ),
]


def make_chunk_boundary_texts(seed):
    """Generate texts that end at or next to a chunk boundary, with "x" occurring rarely or in long runs."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("xa\né😀", [x_weight, 1, 1, 1, 1], k=length))
        for length in TEXT_LENGTHS
        for x_weight in (0.01, 4, 900)
    ]


def test_masking_matches_regex_substitution_at_chunk_boundaries(spark):
    texts = make_chunk_boundary_texts(seed=0)
    text_col = F.col("text")
    masked_df = create_text_df(spark, texts).withColumn(
        "text",
        mask_spans(text_col, find_matches(text_col, "x+"), lambda _: F.lit("<>")),
    )
    assert collect_column(masked_df, "text") == [
        re.sub("x+", "<>", text) for text in texts
    ]


def test_context_extends_across_other_matches_and_chunks(spark):
    texts = make_chunk_boundary_texts(seed=2)
    matches_per_doc = collect_column(
        create_text_df(spark, texts).withColumn(
            "found", find_matches(F.col("text"), "x+")
        ),
        "found",
    )
    for text, matches in zip(texts, matches_per_doc, strict=True):
        assert [tuple(match.values()) for match in matches] == [
            (
                start,
                end,
                text[start:end],
                text[:start][-CONTEXT_CHARS:],
                text[end:][:CONTEXT_CHARS],
            )
            for start, end in (match.span() for match in re.finditer("x+", text))
        ]


def test_overlapping_chunks_contain_each_character_bigram_once(spark):
    texts = make_chunk_boundary_texts(seed=1)
    chunks_per_doc = collect_column(
        create_text_df(spark, texts).withColumn(
            "pieces", split_into_chunks(F.col("text"), overlap=1)
        ),
        "pieces",
    )
    for text, chunks in zip(texts, chunks_per_doc, strict=True):
        assert [pair for chunk in chunks for pair in pairwise(chunk)] == list(
            pairwise(text)
        )
