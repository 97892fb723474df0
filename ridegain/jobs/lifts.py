"""Maintain the experiment lifts: a CSV log of raw entries and the CSV lookup that every report reads.

Each file ingests an entry only once, so deletes and edits, whether made by a command or manually, persist
until a new entry is recorded for that week.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegain.functions.calendar import WEEK, iso_labels
from ridegain.operators.lifts import (
    validate_entries,
    get_invalid_entries,
    get_latest_per_week,
    get_valid_entries,
)
from ridegain.outputs import RAW_LIFTS_SCHEMA, Outputs
from ridegain.sources.store import StoredTable, read_csv
from ridegain.sources.warehouse import Warehouse

ENTRIES = "lift_entries"


def _append_entries(warehouse: Warehouse, raw_entries: DataFrame) -> None:
    """Append a small batch to the entries table, assigning sequential ids in input order after the current maximum."""
    last_id = (
        warehouse.read(ENTRIES).agg(F.max("entry_id")).first()[0]
        if warehouse.has(ENTRIES)
        else None
    )
    entry_id = F.monotonically_increasing_id() + (last_id or 0) + 1
    warehouse.append(ENTRIES, raw_entries.coalesce(1).withColumn("entry_id", entry_id))


def _build_entry(
    spark: SparkSession, week_start: date, pre_existing: float, new_pp: float
) -> DataFrame:
    if week_start.weekday() != 0:
        raise ValueError(
            f"a week starts on a Monday, but {week_start} is a {week_start:%A}"
        )
    if not all(-1 < lift < math.inf for lift in (pre_existing, new_pp)):
        raise ValueError("a lift must be a finite number above -1")
    year, week, _ = week_start.isocalendar()
    return spark.createDataFrame(
        [(week, year, week_start.isoformat(), float(pre_existing), float(new_pp))],
        RAW_LIFTS_SCHEMA,
    )


def record_lift(
    warehouse: Warehouse, week_start: date, pre_existing: float, new_pp: float
) -> None:
    """Append one week's lifts to the entries table, superseding any earlier entries for that week."""
    _append_entries(
        warehouse, _build_entry(warehouse.spark, week_start, pre_existing, new_pp)
    )


def import_lifts(warehouse: Warehouse, csv_file: str) -> None:
    """Append a manually maintained CSV to the entries table as is. Later rows supersede earlier ones."""
    _append_entries(warehouse, read_csv(warehouse.spark, csv_file, RAW_LIFTS_SCHEMA))


def append_lifts(entries: DataFrame, outputs: Outputs) -> DataFrame:
    """Append new raw entries to the CSV log, dropping only exact duplicates, and return the log's rows."""
    csv_log = outputs.lift_log_csv()
    logged_ids = outputs.logged_entries()
    is_incremental = csv_log.exists() and logged_ids.exists()
    log_rows = csv_log.append_distinct(
        entries.join(logged_ids.read(), "entry_id", "left_anti")
        if is_incremental
        else entries
    )
    logged_ids.replace(
        _union_with_stored(entries.select("entry_id"), logged_ids).distinct()
    )
    return log_rows


def read_lookup(outputs: Outputs) -> DataFrame:
    """Read and validate the stored lift lookup.

    Raises:
        ValueError: If a manual edit introduced a duplicate week or an invalid row.
    """
    table = outputs.lift_lookup()
    lookup = table.read()
    by_week = validate_entries(
        lookup.withColumn(WEEK, F.col(WEEK).cast("string"))
    ).groupBy(WEEK)
    error_reason = (
        F.when(F.count("*") > 1, "repeated").otherwise(F.max("reason")).alias("fault")
    )
    if (
        invalid_row := by_week.agg(error_reason)
        .filter(F.col("fault").isNotNull())
        .first()
    ):
        raise ValueError(
            f"the week {invalid_row[WEEK]} in {table.folder()} is faulty: {invalid_row.fault}"
        )
    return lookup


def get_current_lifts(entries: DataFrame, outputs: Outputs | None) -> DataFrame:
    """Return each week's lifts from the stored lookup, if any, overridden by newer entries not yet merged."""
    latest = get_latest_per_week(get_valid_entries(entries))
    if outputs is None or not outputs.lift_lookup().exists():
        return latest
    if outputs.merged_entries().exists():
        merged_ids = (
            outputs.merged_entries()
            .read()
            .select(F.col(WEEK).alias("week"), F.col("entry_id").alias("seen_id"))
        )
        is_merged = (F.col(WEEK) == F.col("week")) & (
            F.col("entry_id") <= F.col("seen_id")
        )
        latest = latest.join(merged_ids, is_merged, "left_anti")
    return _upsert_weeks(read_lookup(outputs), latest)


def merge_lifts(entries: DataFrame, outputs: Outputs) -> DataFrame:
    """Merge valid entries into the lookup, quarantine invalid ones with a reason, and return the lookup.

    The highest entry id per week takes precedence, so the result does not depend on entry order or batching.
    """
    merged = outputs.merged_entries()
    quarantine = outputs.invalid_lifts()
    quarantine.replace(
        _union_with_stored(get_invalid_entries(entries), quarantine).distinct()
    )
    lookup = outputs.lift_lookup().replace(get_current_lifts(entries, outputs))
    merged.replace(
        get_latest_per_week(_union_with_stored(get_valid_entries(entries), merged))
    )
    return lookup


def upsert_lift(
    outputs: Outputs, week_start: date, pre_existing: float, new_pp: float
) -> DataFrame:
    """Upsert one week's lifts into the lookup, bypassing the entries table, and return the lookup."""
    entry = _build_entry(outputs.spark, week_start, pre_existing, new_pp)
    row = entry.withColumns({WEEK: F.lit(week_start), "entry_id": F.lit(None)})
    return outputs.lift_lookup().replace(_upsert_weeks(read_lookup(outputs), row))


def delete_lift_week(
    entries: DataFrame, outputs: Outputs, week_num: int, year_num: int
) -> None:
    """Delete an ISO week from the lookup, and delete the CSV log rows entered with that week and year number.

    Pending entries are merged first so that a later merge cannot restore the week from them.
    """

    def exclude_week(df: DataFrame) -> DataFrame:
        return df.filter(
            ~(
                F.col("week_num").eqNullSafe(week_num)
                & F.col("year_num").eqNullSafe(year_num)
            )
        )

    outputs.lift_lookup().replace(
        exclude_week(merge_lifts(entries, outputs).withColumns(iso_labels(WEEK)))
    )
    if (csv_log := outputs.lift_log_csv()).exists():
        csv_log.replace(exclude_week(csv_log.read()))


def _union_with_stored(df: DataFrame, table: StoredTable) -> DataFrame:
    return df.unionByName(table.read().select(*df.columns)) if table.exists() else df


def _upsert_weeks(lookup: DataFrame, updates: DataFrame) -> DataFrame:
    return lookup.join(updates, WEEK, "left_anti").unionByName(updates)
