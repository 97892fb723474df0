"""Predefined queries that run the operators on a corpus directory. Large outputs are hashed for comparing runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegain.llm import (
    bpe,
    extraction,
    jaccard,
    mixing,
    neighbours,
    pii,
    quality,
    secret_scan,
    tables,
)
from ridegain.llm.secret_scan.scan import THRESHOLD
from ridegain.llm.spans import format_spans
from ridegain.sources.scratch import stage

FOLDS, HELD_OUT_FOLD = 3, 1
BASE_PII_KINDS = ("email", "ip", "card", "phone")
QUERY_EVERY, NEIGHBOURS = 20, 20


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on the pages that explicitly mark up their article."""
    pages = tables.read(spark, data_dir, "pages")
    extracted = extraction.extract(
        pages, extraction.train(extraction.pseudo_label_pages(pages))
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on two thirds of the corpus labels, holding out the rest."""
    labels = (
        tables.read(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .withColumnRenamed("quality", "label")
    )
    return quality.train(tables.read(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label, if any, was held out from training."""
    scored = quality.score(
        tables.read(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate count and the offsets, scores and digests of its detected secrets."""
    forest = secret_scan.train(secret_scan.starter_findings(spark))
    scanned = secret_scan.find(
        tables.read(spark, data_dir, "documents"), forest, path="source"
    )
    secrets = F.filter("candidates", lambda candidate: candidate["score"] >= THRESHOLD)

    def hash_secret(secret: Column) -> Column:
        return secret.withField("sha256", F.sha2(secret["value"], 256)).dropFields(
            "value", "before", "after"
        )

    return scanned.select(
        "doc_id",
        F.size("candidates").cast("long").alias("n_candidates"),
        F.size(secrets).cast("long").alias("n_secrets"),
        F.transform(secrets, hash_secret).alias("secrets"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum doc_id in its near-duplicate group."""
    groups = jaccard.near_duplicates(tables.read(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `near_duplicate_groups` columns plus each document's number of direct near-duplicate links."""
    groups = jaccard.link_counts(tables.read(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document draw in the default mixture, which rebalances sources at the same corpus size."""
    docs = tables.read(spark, data_dir, "documents")
    word_counts = stage(
        docs.select("doc_id", "source", mixing.word_count("text").alias("n_tokens")),
        "word-counts",
    )
    return mixing.mix(word_counts, tokens=F.col("n_tokens"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th vector, measuring recall against brute force on a sample."""
    vectors = tables.read(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    index = neighbours.Index.build(vectors)
    results = stage(
        index.search(queries, NEIGHBOURS, index.radius_for(queries, NEIGHBOURS)),
        "nearest-neighbours",
    )
    return results.withColumn(
        "sample_recall", F.lit(index.recall_of(results, queries, NEIGHBOURS))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the PII detected in each document.

    Validated spans of the four base kinds are always reported. Other kinds are included in `spans` only if they
    meet the threshold. `scores` is in the same order as `spans`.
    """
    scanned = pii.find(tables.read(spark, data_dir, "documents"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    reported = F.filter(
        "pii",
        lambda span: span["kind"].isin(*BASE_PII_KINDS)
        | (span["score"] >= pii.THRESHOLD),
    )
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(reported).alias("spans"),
        reported["score"].alias("scores"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        tables.read(spark, data_dir, "documents"), bpe.Tokenizer()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
