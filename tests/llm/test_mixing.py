import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegain.llm.mixing import MixtureConfig, mix
from tests.support import (
    create_df,
    rows,
    collect_sorted_tuples,
    disable_broadcast_joins,
)

CORPUS_SCHEMA = "doc_id long, source string, n_tokens long"
MAX_DOC_TOKENS = 50


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    sources = rng.choices(["hot", "b", "c", None, "tiny"], [60, 20, 10, 8, 2], k=4_000)
    return [
        (doc_id, source, rng.randint(0, MAX_DOC_TOKENS))
        for doc_id, source in enumerate(sources)
    ]


def run_mix(spark, corpus, config, num_partitions=2):
    return mix(
        create_df(spark, CORPUS_SCHEMA, corpus).repartition(num_partitions),
        config,
        F.col("n_tokens"),
    )


def sum_tokens_by_source(records):
    totals = Counter()
    for _, source, n_tokens in records:
        totals[source] += n_tokens
    return totals


def test_meets_target_entropy_and_per_source_token_budgets(spark, corpus):
    result = run_mix(
        spark, corpus, MixtureConfig(target_entropy=0.9, max_epochs=9, budget=1.5)
    ).toArrow()
    weights = dict(collect_sorted_tuples(result, "source", "weight"))
    token_counts = sum_tokens_by_source(corpus)
    raw_weights = {
        source: n_tokens ** result["exponent"][0].as_py()
        for source, n_tokens in token_counts.items()
    }
    assert weights == pytest.approx(
        {
            source: raw_weight / sum(raw_weights.values())
            for source, raw_weight in raw_weights.items()
        }
    )
    assert -sum(weight * np.log(weight) for weight in weights.values()) / np.log(
        5
    ) == pytest.approx(0.9, abs=1e-5)

    doc_counts = Counter(result["doc_id"].to_pylist())
    for source, sampled_tokens in sum_tokens_by_source(
        collect_sorted_tuples(result, "doc_id", "source", "n_tokens")
    ).items():
        budget = round(weights[source] * 1.5 * token_counts.total())
        assert budget - MAX_DOC_TOKENS < sampled_tokens <= budget
        full_epochs = budget // token_counts[source]
        assert {
            doc_counts[doc_id]
            for doc_id, doc_source, _ in corpus
            if doc_source == source
        } == {full_epochs, full_epochs + 1}


def test_max_epochs_takes_precedence_over_target_entropy(spark, corpus):
    mixed_df = run_mix(spark, corpus, MixtureConfig(target_entropy=1, max_epochs=3))
    assert (
        2.98
        < sum_tokens_by_source(
            collect_sorted_tuples(mixed_df, "doc_id", "source", "n_tokens")
        )["tiny"]
        / sum_tokens_by_source(corpus)["tiny"]
        <= 3
    )


def test_corpus_above_target_entropy_is_unchanged(spark, corpus):
    assert (
        collect_sorted_tuples(
            run_mix(spark, corpus, MixtureConfig(target_entropy=0.3)),
            "doc_id",
            "source",
            "n_tokens",
        )
        == corpus
    )


def test_sampling_depends_only_on_seed_and_interleaves_sources(spark, corpus):
    baseline_df = run_mix(spark, corpus, MixtureConfig())
    assert not re.search(
        "Python|InArrow", baseline_df._jdf.queryExecution().executedPlan().toString()
    )
    with disable_broadcast_joins(spark):
        assert collect_sorted_tuples(
            run_mix(spark, corpus, MixtureConfig(), 7), "doc_id", "epoch"
        ) == collect_sorted_tuples(baseline_df, "doc_id", "epoch")
    assert collect_sorted_tuples(
        run_mix(spark, corpus, MixtureConfig(seed=1)), "doc_id", "epoch"
    ) != collect_sorted_tuples(baseline_df, "doc_id", "epoch")
    is_hot = [row["source"] == "hot" for row in rows(baseline_df, "position")]
    assert np.mean(is_hot[: len(is_hot) // 2]) == pytest.approx(
        np.mean(is_hot), abs=0.1
    )


def test_handles_nulls_duplicates_and_empty_input(spark):
    records = [
        (1, "a", "x y", 0),
        (1, "a", "x y", 0),
        (None, None, " x\ty\nz w ", 0),
        (2, "b", None, 0),
        (3, "b", "", 0),
    ]
    docs_df = create_df(
        spark, "doc_id long, source string, text string, key int", records
    ).selectExpr("*", "'x' AS epoch")
    assert collect_sorted_tuples(mix(docs_df), "doc_id", "key", "epoch", "weight") == [
        (None, 0, 0, 0.5),
        (1, 0, 0, 0.5),
        (1, 0, 0, 0.5),
        (2, 0, 0, 0.0),
        (3, 0, 0, 0.0),
    ]
    assert mix(docs_df.limit(0)).collect() == []


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError):
        MixtureConfig(budget=3, max_epochs=2)
