"""From raw documents to a mixed, tokenized training corpus.

Each stage takes the previous stage's output and the corpus directory, which contains the quality labels.
Results are checkpointed to shared storage, so executor loss does not force earlier stages to be recomputed.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegain.llm import bpe, jaccard, mixing, quality, secret_scan, tables
from ridegain.llm.queries import quality_model
from ridegain.session import build_session
from ridegain.sources.scratch import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the corpus's quality classifier. Null text is treated as empty."""
    return quality.filter_by_quality(docs, quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest doc_id per near-duplicate group. Rows with no words or no ID are all kept."""
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`. No rows are dropped, and null text stays null."""
    model = secret_scan.train(secret_scan.starter_findings(spark))
    return secret_scan.redact(docs, model, path="source").withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling large ones and upsampling small ones. Null counts as its own source."""
    nested_df = docs.select("doc_id", "source", F.struct(docs["*"]).alias("document"))
    return mixing.mix(nested_df, tokens=mixing.word_count("document.text")).select(
        "document.*"
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and an `is_lossless` round-trip flag. Null text has no tokens."""
    encoded_df = bpe.round_trip(docs, bpe.Tokenizer())
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    result_df = encoded_df.withColumns(
        {"n_tokens": F.size("token_ids").cast("long"), "is_lossless": is_lossless}
    )
    return result_df.drop("text", "decoded")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a corpus directory."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
