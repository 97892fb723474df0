"""Streaming job that maintains observed and incremental ride counts per week and segment.

A ride's eligibility and segment depend on the run date and on static tables that can change between restarts.
The persisted state is therefore independent of both: it holds the distinct valid rides, stored per micro-batch.
Each start rebuilds the ledger from those rides and the current static tables, and each later batch adds its own
counts. The report end date is applied only at read time.
"""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegain.functions.calendar import WEEK
from ridegain.functions.rules import MANAGED, is_after_launch
from ridegain.operators.attribution import with_weights
from ridegain.operators.joins import build_skew_probes
from ridegain.operators.riders import with_profiles
from ridegain.operators.rides import filter_valid_ride_records
from ridegain.operators.weekly_rides import (
    filter_managed,
    get_segment_rides,
    count_weekly_rides,
)
from ridegain.session import run_concurrently
from ridegain.sources.files import Location
from ridegain.sources.scratch import stage
from ridegain.streaming.repeats import deduplicate_stream
from ridegain.streaming.sinks import StreamJob
from ridegain.study import Study

LEDGER_SCHEMA = "starting_week_date date, user_type string, num_rides bigint, incremental_rides double"
KEYS = [WEEK, "user_type"]
FINISHED = ".finished"


def incremental_weeks(study: Study) -> StreamJob:
    """Build the ledger job. Segments, enterprise matches, lifts and shares are staged up front, not per batch."""
    settings = study.settings
    post_launch_rides = study.warehouse.stream("rides").filter(
        is_after_launch("requested_at", settings.launch)
    )
    rides = deduplicate_stream(
        filter_valid_ride_records(post_launch_rides, settings.ride_cutoff), ["ride_id"]
    )
    ledger = _Ledger(study, rides)
    writer = rides.writeStream.foreachBatch(ledger.add).option(
        "checkpointLocation", f"{ledger.state}/checkpoint"
    )
    return StreamJob(study.spark, writer, ledger.read, prepare=ledger.restate)


class _Ledger:
    def __init__(self, study: Study, rides: DataFrame) -> None:
        self._settings = study.settings
        population = study.population
        self._table = study.outputs.table("incremental_weeks", LEDGER_SCHEMA, keys=KEYS)
        self.state = f"{self._table.path}_state/launch_{study.settings.launch}_cutoff_{study.settings.ride_cutoff}"
        self._batches = Location(study.spark, f"{self.state}/rides")
        self._reader = study.spark.read.schema(rides.schema)
        self._probe = build_skew_probes(population.recent("rides"), "rider_id")[
            "rider_id"
        ]
        segments = population.rider_profiles().filter(
            F.col("most_used_business_program_type_cleaned") == MANAGED
        )
        self._profiles, self._enterprise_ids, self._lifts, self._excess = (
            run_concurrently(
                study.spark,
                lambda: stage(segments, "managed-riders"),
                lambda: stage(population.enterprise_ride_ids(), "enterprise-ids"),
                lambda: stage(study.lifts(), "lifts"),
                lambda: stage(study.linear_excess(), "excess"),
            )
        )

    def read(self) -> DataFrame:
        """Return the ledger rows for weeks through the report end date."""
        self._table.create_if_missing()
        return self._table.read().filter(F.col(WEEK) <= self._settings.report_start)

    def restate(self) -> None:
        """Rebuild the ledger from all committed batches, including any interrupted before their upsert."""
        if batch_paths := [(self._batches / name).path for name in self._kept()]:
            self._table.replace(
                self._valued(self._counts(self._reader.parquet(*batch_paths)))
            )
        elif self._table.exists():
            self._table.replace(self._table.read().limit(0))

    def add(self, rides: DataFrame, batch_id: int) -> None:
        """Persist a micro-batch and add its counts to the affected weeks, skipping replays of committed batches."""
        batch_name = f"{batch_id:010d}-{uuid4().hex}"
        if any(
            int(committed_name.partition("-")[0]) == batch_id
            for committed_name in self._kept()
        ):
            # The batch must still be evaluated so that its ride IDs reach the deduplication state.
            rides.write.format("noop").mode("append").save()
            return
        rides.write.parquet((self._batches / batch_name).path)
        (self._batches / f"{batch_name}{FINISHED}").touch()
        counts = self._counts(self._reader.parquet((self._batches / batch_name).path))
        if self._table.exists():
            previous_counts = self._table.read().select(
                *KEYS, F.col("num_rides").alias("before")
            )
            total = F.col("num_rides") + F.zeroifnull("before")
            counts = counts.join(previous_counts, KEYS, "left").select(
                *KEYS, total.alias("num_rides")
            )
        self._table.upsert(self._valued(counts))

    def _kept(self) -> list[str]:
        return [
            name.removesuffix(FINISHED)
            for name in self._batches.names()
            if name.endswith(FINISHED)
        ]

    def _counts(self, rides: DataFrame) -> DataFrame:
        """Count managed rides per week and segment.

        Both joins are inner joins, so a small batch is broadcast and the static tables are scanned without a shuffle.
        """
        business_rides = rides.filter("is_business_ride").join(
            self._enterprise_ids, "ride_id"
        )
        confirmed_rides = business_rides.unionByName(
            rides.filter(~F.col("is_business_ride"))
        )
        enriched_rides = with_profiles(
            confirmed_rides, self._profiles, self._settings.launch, self._probe
        )
        return count_weekly_rides(
            filter_managed(get_segment_rides(enriched_rides, self._settings.launch))
        )

    def _valued(self, counts: DataFrame) -> DataFrame:
        weighted = with_weights(counts, self._lifts, self._excess)
        return weighted.withColumn(
            "incremental_rides", F.col("num_rides") * F.col("incremental_weight")
        )
