"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. (2013), "Ad click prediction: a view from the trenches". It is sequential, so
the examples are partitioned into shards that each train from the same state, and the shard states are averaged after
every epoch (iterative parameter mixing, McDonald et al. 2010). Scoring is a single scan without a shuffle.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegain.llm.batches import make_batch_udf, use_small_batches
from ridegain.llm.ragged import lengths_to_parent_indices, find_runs
from ridegain.llm.words import PUNCTUATION_BYTE_CLASSES, hash_ngrams, hash_words
from ridegain.sources.scratch import stage

EXAMPLES_PER_SHARD = 2_500


class SparseRows(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class HashedNgrams:
    """Hashing vectoriser mapping n-grams of 1 to `longest` words to 2 ** `bits` features. Punctuation counts as words."""

    bits: int = 18
    longest: int = 2

    @property
    def size(self) -> int:
        """The number of features."""
        return 1 << self.bits

    def of(self, texts: pa.Array) -> SparseRows:
        """Vectorise each text as L2-normalised n-gram counts plus three indicator features.

        Normalisation loses the length and repetitiveness of a text, so the indicators encode the intercept, the
        log2 bucket of the word count, and the distinct n-gram ratio in buckets of 0.1.
        """
        word_hashes, word_counts = hash_words(texts, PUNCTUATION_BYTE_CLASSES)
        ngrams = (
            hash_ngrams(word_hashes, word_counts, n) for n in range(1, self.longest + 1)
        )
        flat_indices = np.sort(
            np.concatenate([self._cells(*hashed) for hashed in ngrams])
        )
        starts, counts = find_runs(flat_indices)
        rows = flat_indices[starts] >> self.bits
        features = flat_indices[starts] & (self.size - 1)
        sum_per_text = partial(np.bincount, rows, minlength=len(texts))
        values = counts / np.sqrt(sum_per_text(counts**2))[rows]

        distinct_bucket = 10 * sum_per_text() // np.maximum(sum_per_text(counts), 1)
        indicators = np.column_stack(
            [np.zeros(len(texts)), 1 + distinct_bucket, 12 + np.log2(word_counts + 1)]
        ).astype(np.int64)
        indicator_rows = np.repeat(np.arange(len(texts)), indicators.shape[1])
        insert_indices = np.searchsorted(rows, indicator_rows)
        return SparseRows(
            np.insert(rows, insert_indices, indicator_rows),
            np.insert(features, insert_indices, indicators.ravel() % self.size),
            np.insert(values, insert_indices, 1.0),
        )

    def _cells(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return lengths_to_parent_indices(counts) << self.bits | hashes.view(
            np.int64
        ) & (self.size - 1)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with learning rate `alpha / (beta + sqrt(n))` and L1/L2 regularisation.

    The per-feature state is `z`, the adjusted sum of gradients, and `n`, the sum of squared gradients.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the regularised cumulative loss. Most are exactly 0."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self, z: np.ndarray, n: np.ndarray, examples: SparseRows, labels: np.ndarray
    ) -> None:
        """Update `z` and `n` in place, one example at a time."""
        row_offsets = np.searchsorted(examples.rows, np.arange(len(labels) + 1))
        for start, end, label in zip(row_offsets, row_offsets[1:], labels):
            features = examples.features[start:end]
            values = examples.values[start:end]
            old_n = n[features]
            weights = self.weights(z[features], old_n)
            gradient = (_sigmoid(weights @ values) - label) * values
            new_n = old_n + gradient**2
            z[features] += (
                gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
            )
            n[features] = new_n


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hashed feature."""

    ngrams: HashedNgrams
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return each text's probability of label 1, computed as the sigmoid of a sparse dot product."""
        matrix = self.ngrams.of(texts)
        return pa.array(
            _sigmoid(
                np.bincount(
                    matrix.rows,
                    self.weights[matrix.features] * matrix.values,
                    len(texts),
                )
            )
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    epochs: int = 3,
    ngrams: HashedNgrams = HashedNgrams(),
    ftrl: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a model on the full texts of `docs` (doc_id, text) labelled 0 or 1 in `labels` (doc_id, label).

    At most `max_examples` labelled documents are used, sampled by smallest id hash. Other labels and null ids are
    ignored, and null text is treated as empty. Rows are deduplicated by id, keeping the minimum label and the first
    text in sort order. With no examples all weights are 0, so every text scores 0.5. The model does not depend on
    input partitioning.
    """
    use_small_batches(docs.sparkSession)
    examples = stage(
        _sample_training_examples(docs, labels, max_examples), "quality-examples"
    )
    n_shards = max(1, math.ceil(examples.count() / EXAMPLES_PER_SHARD))
    sharded = examples.repartitionById(
        n_shards, F.pmod(F.hash("doc_id"), F.lit(n_shards))
    )
    z, n = np.zeros((2, ngrams.size))
    for epoch in range(epochs):
        shuffled = sharded.sortWithinPartitions(F.xxhash64(F.lit(epoch), "doc_id"))
        deltas = shuffled.mapInArrow(
            partial(_run_epoch, ngrams, ftrl, z, n), "feature long, z double, n double"
        )
        delta_sums = (
            deltas.groupBy("feature")
            .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
            .toArrow()
        )
        updated_features = delta_sums["feature"].to_numpy()
        z[updated_features] += delta_sums["z"].to_numpy() / n_shards
        n[updated_features] += delta_sums["n"].to_numpy() / n_shards
    return QualityModel(ngrams, ftrl.weights(z, n))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score the full `text`, adding or replacing `score` (0 to 1) and `predicted` (1 if the score is at least 0.5).

    Null text is scored as empty, from its indicator features alone. Duplicate rows are preserved, and empty input
    gives empty output.
    """
    scored = docs.withColumn(
        "score", make_batch_udf(model.probabilities, "double")("text")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose `text` scores at least `threshold`, unchanged."""
    return docs.filter(
        make_batch_udf(model.probabilities, "double")("text") >= threshold
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled ids before joining their texts, so that only the sampled texts are shuffled."""
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def _run_epoch(
    ngrams: HashedNgrams, ftrl: Ftrl, start_z: np.ndarray, start_n: np.ndarray, batches
):
    """Train on one shard for one epoch and yield the per-feature deltas of `z` and `n`."""
    z, n = start_z.copy(), start_n.copy()
    for batch in batches:
        ftrl.learn(z, n, ngrams.of(batch["text"]), batch["label"].to_numpy())
    updated = np.flatnonzero(z != start_z)
    yield pa.record_batch(
        {"feature": updated, "z": (z - start_z)[updated], "n": (n - start_n)[updated]}
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
