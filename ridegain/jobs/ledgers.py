"""Maintain two ledgers of weekly ride counts per segment: the full reported history and the current counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegain.functions.calendar import WEEK, iso_labels
from ridegain.functions.rules import NEW_PP, PRE_EXISTING
from ridegain.outputs import Outputs

LEDGER_WEEK = "week_starting_date"
KEYS = [LEDGER_WEEK, "user_type"]
CSV_SEGMENTS = (PRE_EXISTING, NEW_PP)


def _to_ledger_entries(counts: DataFrame) -> DataFrame:
    positive_counts = counts.filter(F.col("num_rides") > 0)
    return positive_counts.select(
        F.col(WEEK).alias(LEDGER_WEEK), "user_type", "num_rides"
    )


def append_counts(counts: DataFrame, outputs: Outputs) -> DataFrame:
    """Append a run's weekly counts to the CSV ledger, preserving the earlier counts of restated weeks."""
    entries = _to_ledger_entries(counts).filter(F.col("user_type").isin(*CSV_SEGMENTS))
    return outputs.ledger_csv().append_distinct(
        entries.withColumns(iso_labels(LEDGER_WEEK))
    )


def insert_initial_counts(counts: DataFrame, outputs: Outputs) -> None:
    """Insert the counts computed at week close. Existing (week, segment) rows are left unchanged."""
    ledger = outputs.ledger()
    entries = _to_ledger_entries(counts)
    if ledger.exists():
        entries = entries.join(ledger.read(), KEYS, "left_anti")
    ledger.upsert(
        entries.withColumns(
            {"first_num_rides": F.col("num_rides"), "restated": F.lit(False)}
        )
    )


def merge_restated_counts(counts: DataFrame, outputs: Outputs) -> DataFrame:
    """Upsert restated counts, delete rows whose count dropped to 0, and return the ledger."""
    ledger = outputs.ledger()
    ledger.create_if_missing()
    updates = counts.select(
        F.col(WEEK).alias(LEDGER_WEEK),
        "user_type",
        F.col("num_rides").alias("later_rides"),
    )
    latest_count = F.coalesce("later_rides", "num_rides")
    merged = ledger.read().join(updates, KEYS, "full").filter(latest_count > 0)
    is_restated = ~latest_count.eqNullSafe(F.col("first_num_rides"))
    return ledger.replace(
        merged.withColumns({"num_rides": latest_count, "restated": is_restated})
    )
