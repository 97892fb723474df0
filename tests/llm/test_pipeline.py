import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from ridegain.llm import bpe
from ridegain.sources.scratch import stage
from tests.llm.made_up import DOCUMENTS_SCHEMA, generate_prose, words
from tests.support import create_df, rows

# Fake password for testing.
SECRET = "password=7c1e9b40d2af63e815"
NEAR_COPY = 1
WITH_SECRET = 2
JUNK = range(300, 360)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [generate_prose(rng, rng.randint(80, 200)) for _ in range(300)] + [
        " | ".join(words(rng, 90)) for _ in JUNK
    ]
    texts[NEAR_COPY] = f"{texts[0]} and one more"
    texts[WITH_SECRET] += f" {SECRET} {generate_prose(rng, 5)}"
    docs = [
        (doc_id, text, "en", "small" if doc_id < 90 else "hot", len(text))
        for doc_id, text in enumerate(texts)
    ]
    create_df(spark, DOCUMENTS_SCHEMA, docs).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id not in JUNK)) for doc_id in range(0, len(texts), 2)]
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, corpus_dir):
    result = rows(corpus_pipeline.run(spark, corpus_dir))
    doc_counts = Counter(row["doc_id"] for row in result)
    assert doc_counts.keys() & {0, NEAR_COPY, *JUNK} == {0}
    assert (
        all(doc_counts[doc_id] in (1, 2) for doc_id in range(2, 90))
        and max(doc_counts.values()) == 2
    )
    assert 0.38 < sum(row["source"] == "small" for row in result) / len(result) < 0.46
    assert all(
        row["is_lossless"] and row["n_tokens"] == len(row["token_ids"])
        for row in result
    )

    redacted_row = next(row for row in result if row["doc_id"] == WITH_SECRET)
    text = (
        bpe.Tokenizer()
        .decode(pa.array([redacted_row["token_ids"]]))[0]
        .as_py()
        .decode()
    )
    assert "password=<SECRET> " in text and redacted_row["n_chars"] == len(text)


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, corpus_dir, name, apply
):
    clean_text = generate_prose(random.Random(1), 30_000)
    edge_case_rows = [(1, clean_text, "en", "a", 1)] * 2 + [
        (2, None, None, None, None),
        (3, "", "", "", 0),
        (None, "a b", "en", "a", 3),
    ]
    colliding_columns = [
        f"'x' AS {column}"
        for column in (
            "score",
            "label",
            "component_id",
            "candidates",
            "epoch",
            "document",
        )
    ]
    docs_df = stage(
        create_df(spark, DOCUMENTS_SCHEMA, edge_case_rows).selectExpr(
            "*", *colliding_columns
        ),
        "odd",
    )
    result = apply(spark, docs_df, corpus_dir).toArrow()
    assert set(result["epoch"].to_pylist()) == {"x"}
    assert name == "bpe_encoding" or result.column_names == docs_df.columns
    doc_counts = Counter(result["doc_id"].to_pylist())
    assert doc_counts[1] == (1 if name == "jaccard_join" else 2)
    assert name == "quality_classifier" or [
        doc_counts[2],
        doc_counts[3],
        doc_counts[None],
    ] == [1, 1, 1]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_df(spark, "doc_id long, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
