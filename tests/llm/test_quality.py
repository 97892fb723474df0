import math
import random

import numpy as np
import pyarrow as pa
import pytest

from ridegain.llm import quality
from tests.llm.made_up import collect_column, generate_prose, create_text_df, words
from tests.support import create_df

LABEL_SCHEMA = "doc_id long, label int"


def make_corrupted_text(rng):
    """Generate synthetic, deliberately corrupted text."""
    tokens = words(rng, rng.randint(30, 200))
    return rng.choice(
        [" | ".join(tokens), "!! ".join(tokens).upper(), f"{tokens[0]} " * len(tokens)]
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    labels = [int(rng.random() < 0.7) for _ in range(600)]
    return (
        create_text_df(
            spark,
            [
                (
                    generate_prose(rng, rng.randint(30, 300))
                    if is_clean
                    else make_corrupted_text(rng)
                )
                for is_clean in labels
            ],
        ),
        labels,
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    docs_df, labels = corpus
    return quality.train(
        docs_df, create_df(spark, LABEL_SCHEMA, list(enumerate(labels[:400])))
    )


def test_held_out_accuracy(corpus, model):
    docs_df, labels = corpus
    predicted = collect_column(quality.score(docs_df, model), "predicted")
    assert np.mean(np.equal(predicted[400:], labels[400:])) >= 0.98
    assert quality.filter_by_quality(docs_df, model).count() == sum(predicted)


def test_ftrl_update_matches_published_algorithm():
    ftrl = quality.Ftrl()
    ngrams = quality.HashedNgrams()
    labels = [1, 0, 1, 0]
    feature_matrix = ngrams.of(pa.array(["a b a", "b | c", "a b c", "| |"]))
    z, n = np.zeros((2, ngrams.size))
    ftrl.learn(z, n, feature_matrix, np.array(labels))

    expected_z, expected_n = np.zeros((2, ngrams.size))
    for row, label in enumerate(labels):
        example = dict(
            zip(
                feature_matrix.features[feature_matrix.rows == row],
                feature_matrix.values[feature_matrix.rows == row],
            )
        )
        weights = dict.fromkeys(example, 0.0)
        for i in example:
            if abs(expected_z[i]) > ftrl.l1:
                denominator = (
                    ftrl.beta + math.sqrt(expected_n[i])
                ) / ftrl.alpha + ftrl.l2
                weights[i] = (
                    math.copysign(ftrl.l1, expected_z[i]) - expected_z[i]
                ) / denominator
        probability = 1 / (
            1 + math.exp(-sum(weights[i] * value for i, value in example.items()))
        )
        for i, value in example.items():
            gradient = (probability - label) * value
            sigma = (
                math.sqrt(expected_n[i] + gradient**2) - math.sqrt(expected_n[i])
            ) / ftrl.alpha
            expected_z[i] += gradient - sigma * weights[i]
            expected_n[i] += gradient**2
    assert np.allclose([z, n], [expected_z, expected_n])


def test_model_is_unaffected_by_partitioning_duplicates_and_invalid_labels(
    spark, corpus, model
):
    docs_df, labels = corpus
    noisy_labels = [
        *enumerate(labels[:400]),
        *enumerate(labels[:9]),
        (None, 1),
        (500, None),
        (501, 7),
        (9_999, 0),
    ]
    retrained_model = quality.train(
        docs_df.union(docs_df).selectExpr("*", "0 AS label").repartition(5),
        create_df(spark, LABEL_SCHEMA, noisy_labels),
    )
    assert np.allclose(retrained_model.weights, model.weights)


def test_sharded_training_on_capped_sample_is_accurate(spark, corpus, monkeypatch):
    docs_df, labels = corpus
    monkeypatch.setattr(quality, "EXAMPLES_PER_SHARD", 100)
    sharded_model = quality.train(
        docs_df,
        create_df(spark, LABEL_SCHEMA, list(enumerate(labels[:400]))),
        max_examples=300,
    )
    assert (
        np.mean(
            np.equal(
                collect_column(quality.score(docs_df, sharded_model), "predicted")[
                    400:
                ],
                labels[400:],
            )
        )
        >= 0.97
    )


def test_scores_blank_texts_and_does_not_truncate_long_texts(spark, model):
    rng = random.Random(3)
    clean_text = generate_prose(rng, 50_000)
    docs_df = create_text_df(
        spark, [None, "", " \n", clean_text, clean_text + " |" * 50_000]
    ).selectExpr("*", "'x' AS score")
    null_score, empty_score, blank_score, clean_score, corrupted_tail_score = (
        collect_column(quality.score(docs_df, model), "score")
    )
    assert 0 <= null_score == empty_score == blank_score <= 1
    assert corrupted_tail_score < clean_score


def test_untrained_model_scores_one_half(spark):
    untrained_model = quality.train(
        create_text_df(spark, []), create_df(spark, LABEL_SCHEMA, [])
    )
    assert collect_column(
        quality.score(create_text_df(spark, ["a", None]), untrained_model), "score"
    ) == [0.5, 0.5]
    assert quality.score(create_text_df(spark, []), untrained_model).collect() == []
