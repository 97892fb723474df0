"""Build and incrementally refresh the ride fact table.

Each version of the table is stored with a snapshot of its dependencies: the rider profiles, the program
directory, and a signature of every source load.
"""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegain.errors import DuplicateKeyError
from ridegain.operators.joins import (
    among,
    salt_with_input_split,
    split_by_bloom_filter,
    union_all,
)
from ridegain.operators.programs import PROGRAM_USER
from ridegain.population import RIDE_SOURCES, PreviousSnapshot, Population
from ridegain.session import COMPACT_TIMESTAMPS, run_concurrently, with_defaults
from ridegain.sources.scratch import HIGH_COMPRESSION_CODEC, stage
from ridegain.sources.store import StoredTable
from ridegain.study import LoadChanges, Study

log = logging.getLogger(__name__)


class FactStats(NamedTuple):
    """The ride count and the minimum and maximum `ds` of a ride fact table."""

    rides: int
    first_day: date | None
    last_day: date | None


def store_ride_fact(population: Population, table: StoredTable) -> FactStats:
    """Overwrite the fact table and return its stats. Duplicate ride ids raise an error and abort the overwrite."""
    with (
        with_defaults(table.spark, COMPACT_TIMESTAMPS),
        table.replacing(
            population.ride_fact(), _get_fact_dependencies(population)
        ) as written,
    ):
        row_count, *metrics = written.agg(
            F.count("*"), F.count_distinct("ride_id"), F.min("ds"), F.max("ds")
        ).first()
        stats = FactStats(*metrics)
        if row_count != stats.rides:
            raise DuplicateKeyError(
                f"the ride fact has {row_count} rows for {stats.rides} rides"
            )
    log.info("stored %d rides from %s through %s in %s", *stats, table.path)
    return stats


def ensure_ride_fact(study: Study) -> None:
    """Build the fact table if it does not exist, or refresh it if its sources have changed."""
    table = study.outputs.ride_fact()
    if not table.exists():
        store_ride_fact(study.population, table)
    elif load_changes := study.load_changes():
        refresh_ride_fact(study, load_changes)


def refresh_ride_fact(
    study: Study, load_changes: LoadChanges | None = None
) -> DataFrame:
    """Incrementally refresh the fact table to match a full rebuild, and return the changed rides.

    A late-arriving row can change a rider's segment or a program's activation, affecting rides of any age. The
    profiles and program directory are therefore recomputed and compared with their snapshots, and only rides from
    changed riders, programs or loads are recomputed. Changes are applied with merge-on-read until
    `table.compact()` materializes them. If the table is configured for publishing, it is compacted in the same
    write, since the catalog needs fully merged data.
    """
    population = study.population
    table = study.outputs.ride_fact()
    stored = table.read()
    load_changes = load_changes or study.load_changes()
    if new_load_dates := _get_new_load_dates(table, load_changes):
        population.build_on(
            PreviousSnapshot(
                table.read_beside("programs"),
                table.read_beside("profiles"),
                new_load_dates,
            )
        )
    with with_defaults(study.spark, COMPACT_TIMESTAMPS):
        affected_ids = stage(
            _find_affected_ride_ids(population, table, stored, load_changes),
            "suspect-rides",
        )
        changes = stage(
            _find_changed_rides(
                stored, population.ride_fact(affected_ids), affected_ids
            ),
            "fact-changes",
            HIGH_COMPRESSION_CODEC,
        )
        change_counts = dict(changes.groupBy("change_type").count().collect())
        if "delete" in change_counts:
            # Deletes only occur when source rows are removed, which is rare enough to justify a full rewrite.
            store_ride_fact(population, table)
        elif change_counts or load_changes:
            table.upsert(
                changes.select("new.*"),
                _get_fact_dependencies(population),
                compact=bool(study.settings.fact_table),
            )
    log.info("refreshed %s: %s", table.path, change_counts or "no changes")
    return changes.drop("new")


def _get_fact_dependencies(population: Population) -> dict[str, DataFrame]:
    return {
        "profiles": population.fact_profiles,
        "programs": population.program_directory,
        "loads": population.loads(),
    }


def _get_new_load_dates(table: StoredTable, load_changes: LoadChanges) -> list[str]:
    """Return the dates of new ride source loads, or an empty list if a previously processed load has changed."""
    changed_loads = {
        (source, day)
        for source in RIDE_SOURCES
        for day in load_changes.get(source, {})
        if day is not None
    }
    processed_loads = {
        (source, day) for source, day, _ in table.read_beside("loads").collect()
    }
    return (
        []
        if changed_loads & processed_loads
        else sorted({day for _, day in changed_loads})
    )


def _find_affected_ride_ids(
    population: Population,
    table: StoredTable,
    fact: DataFrame,
    load_changes: LoadChanges,
) -> DataFrame:
    """Return the ride ids that may need an insert, update or delete. Includes all stored rides if a load lost rows."""
    profiles = population.fact_profiles
    programs = population.program_directory
    changed_riders, changed_programs = run_concurrently(
        table.spark,
        lambda: _find_changed_keys(table.read_beside("profiles"), profiles, "rider_id"),
        lambda: _find_changed_keys(
            table.read_beside("programs"), programs, PROGRAM_USER
        ),
    )

    def filter_by_keys(rides: DataFrame, keys: DataFrame) -> DataFrame:
        return among(
            rides.select("ride_id", *keys.columns),
            keys,
            spread_by=salt_with_input_split("ride_id"),
        )

    candidates = [
        filter_by_keys(population.recent("rides"), changed_riders),
        filter_by_keys(fact, changed_programs),
    ]
    for source in RIDE_SOURCES:
        row_count_deltas = load_changes.get(source, {})
        candidates.append(
            population.recent(source).filter(F.col("ds").isin(list(row_count_deltas)))
        )
        if min(row_count_deltas.values(), default=0) < 0:
            candidates.append(fact)
    return union_all(rides.select("ride_id") for rides in candidates).distinct()


def _find_changed_rides(
    stored: DataFrame, recomputed: DataFrame, ride_ids: DataFrame
) -> DataFrame:
    """Return the changed rides in `ride_ids` with their `new` rows. Stored rows are hashed to reduce shuffle size."""
    row_hash = _row_hash(stored)
    summary = F.struct("rider_id", "sub_user_type", row_hash.alias("content"))
    old = (
        split_by_bloom_filter(stored, ride_ids)
        .possible.select("ride_id", summary.alias("old"))
        .join(ride_ids, "ride_id")
    )
    new = recomputed.select(
        "ride_id", row_hash.alias("content"), F.struct(*stored.columns).alias("new")
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return (
        new.join(old, "ride_id", "full")
        .filter(~F.col("content").eqNullSafe(F.col("old.content")))
        .select(
            "ride_id",
            F.coalesce("new.rider_id", "old.rider_id").alias("rider_id"),
            change_type.alias("change_type"),
            F.col("old.sub_user_type").alias("old_sub_user_type"),
            F.col("new.sub_user_type").alias("new_sub_user_type"),
            "new",
        )
    )


def _row_hash(df: DataFrame) -> Column:
    return F.xxhash64(
        *(part for column in df.columns for part in (F.isnull(column), column))
    )


def _find_changed_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    row_hash = _row_hash(old)
    joined = old.select(key, row_hash.alias("old")).join(
        new.select(key, row_hash.alias("new")), key, "full"
    )
    return stage(
        joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(key),
        "changed-keys",
    )
