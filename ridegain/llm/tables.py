"""Tables in a corpus directory, each stored as a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table, selecting the columns declared in `COLUMNS`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(*COLUMNS[table])
