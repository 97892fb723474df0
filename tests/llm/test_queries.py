"""Check the built-in queries on the sample corpus against reference implementations or ground-truth labels."""

import hashlib
import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from ridegain.llm import queries
from tests.llm.made_up import collect_column
from tests.llm.plain import brute_force, plain_spans
from tests.support import rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def stored(sample_dir):
    def read_column_by_id(table_name, column):
        table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))

    return read_column_by_id


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_main_texts(spark, sample_dir, stored):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = list(map(extract_article_text, stored("pages", "html").values()))
    assert (
        collect_column(queries.main_texts(spark, sample_dir), "text", "page_id")
        == expected
    )


def test_quality_scores(spark, sample_dir, stored):
    labels = stored("labels", "quality")
    scored_rows = rows(queries.quality_scores(spark, sample_dir), "doc_id")
    assert [row["doc_id"] for row in scored_rows] == list(stored("documents", "text"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out_rows])
        >= 0.97
    )


def test_secret_findings(spark, sample_dir, stored):
    secret_pattern = re.compile(
        r'(?i)(?<=token = ")[0-9a-f]{40}|(?<=password=)[0-9a-f]{18}|\bAKIA[0-9A-Z]{16}'
    )
    texts = stored("documents", "text").values()
    expected = [
        [match.start() for match in secret_pattern.finditer(text)] for text in texts
    ]
    secrets_per_doc = collect_column(
        queries.secret_findings(spark, sample_dir), "secrets"
    )
    assert (
        any(expected)
        and [[secret["start"] for secret in secrets] for secrets in secrets_per_doc]
        == expected
    )


def test_near_duplicate_links(spark, sample_dir, stored):
    expected = brute_force(list(stored("documents", "text").values()))
    assert (
        collect_sorted_tuples(queries.near_duplicate_links(spark, sample_dir))
        == expected
    )


def test_nearest_neighbours(spark, sample_dir, stored):
    vectors = np.array(list(stored("embeddings", "embedding").values()))
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 20)
        for vec_id in np.argsort(-scores[query_id])[:20]
    }
    actual = collect_sorted_tuples(
        queries.nearest_neighbours(spark, sample_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(ground_truth) and len(
        ground_truth.intersection(actual)
    ) >= 0.9 * len(ground_truth)


def test_personal_data(spark, sample_dir, stored):
    expected_spans = list(map(plain_spans, stored("documents", "text").values()))
    actual = rows(queries.personal_data(spark, sample_dir), "doc_id")
    assert [row["base_sha256"] for row in actual] == [
        sha256(",".join("%s:%d:%d" % span for span in doc_spans))
        for doc_spans in expected_spans
    ]
    assert [row["n_card"] for row in actual] == [
        sum(kind == "card" for kind, *_ in doc_spans) for doc_spans in expected_spans
    ]


def test_bpe_round_trip(spark, sample_dir, stored):
    expected = list(map(sha256, stored("documents", "text").values()))
    assert (
        collect_column(queries.bpe_round_trip(spark, sample_dir), "decoded_sha256")
        == expected
    )
