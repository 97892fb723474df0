"""Train the false-positive filter and use it to scan texts in a single pass without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegain.llm.secret_scan.candidates import find_secret_candidates, features
from ridegain.llm.secret_scan.forest import Forest
from ridegain.llm.spans import let, mask_spans
from ridegain.sources.scratch import stage

THRESHOLD = 0.5
MASK = "<SECRET>"
FINDING_COLUMNS = ("path", "before", "value", "after", "label")


def train(
    findings: DataFrame,
    *,
    max_examples: int = 50_000,
    trees: int = 31,
    depth: int = 9,
    seed: int = 0,
) -> Forest:
    """Train the forest on triaged findings: `path`, `value`, its `before` and `after` context, and `label`.

    Label 1 is a real secret and 0 a false positive. Other labels are ignored, and null strings are treated as empty.
    Findings are deduplicated, and at most `max_examples` are used, sampled by smallest hash.

    Raises:
        ValueError: If there are no labelled findings.
    """
    labelled = (
        findings.select(*FINDING_COLUMNS).filter(F.col("label").isin(0, 1)).distinct()
    )
    sampled = labelled.orderBy(F.xxhash64(*FINDING_COLUMNS)).limit(max_examples)
    features_col = features(F.struct("value", "before", "after"), F.col("path"))
    examples = stage(
        sampled.select(features_col.alias("features"), "label"), "findings"
    )
    if examples.isEmpty():
        raise ValueError("there is no labelled finding to train on")
    return Forest.fit(examples, trees, depth, seed)


def find(docs: DataFrame, forest: Forest, path: str | None = None) -> DataFrame:
    """Add or replace the `candidates` column with the candidate secrets in the full `text`, ordered by offset.

    Each is a struct of `start`, `end`, `value`, `before`, `after` and `score`, the fraction of trees that classify
    it as a secret. Once labelled, candidates can be used as findings for `train`. Null or empty text yields an empty
    array, and a null path is treated as empty. Duplicate rows are preserved, and empty input gives empty output.

    Args:
        path: Name of the column holding each text's source location, such as a file path or URL.
    """
    return docs.withColumn("candidates", _score_candidates(forest, path))


def redact(
    docs: DataFrame,
    forest: Forest,
    path: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Replace candidates in `text` scoring at least `threshold` with `MASK`. Other text and nulls are preserved."""
    secrets = F.filter(
        _score_candidates(forest, path),
        lambda candidate: candidate["score"] >= threshold,
    )
    return docs.withColumn(
        "text", mask_spans(F.col("text"), secrets, lambda _: F.lit(MASK))
    )


def _score_candidates(forest: Forest, path: str | None) -> Column:
    path_col = F.col(path) if path else F.lit("")

    def with_score(candidate: Column) -> Column:
        return candidate.withField(
            "score", let(features(candidate, path_col), forest.votes)
        )

    return F.transform(find_secret_candidates(F.col("text")), with_score)
