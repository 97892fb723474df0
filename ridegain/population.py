"""Build the ride fact table from the raw source tables."""

from collections.abc import Callable
from functools import cache, cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegain.functions.rules import loaded_since
from ridegain.operators import programs, riders, rides
from ridegain.operators.joins import (
    SkewProbe,
    among,
    salt_with_input_split,
    build_skew_probes,
    split_by_bloom_filter,
    union_all,
)
from ridegain.operators.programs import PROGRAM_USER
from ridegain.settings import Settings
from ridegain.sources.scratch import HIGH_COMPRESSION_CODEC, stage

RIDE_SOURCES = ("rides", "enterprise_rides", "program_rides")
DATED_SOURCES = (*RIDE_SOURCES, "program_user_events")
FACT_SOURCES = (*DATED_SOURCES, "riders", "orgs")


class PreviousSnapshot(NamedTuple):
    """Results of a previous run whose ride sources were identical except for the missing `new_days` loads."""

    directory: DataFrame
    profiles: DataFrame
    new_days: list[str]


class Population:
    """The rides, programs and riders in a study, built from a function that reads source tables by name.

    Properties are reused by several steps and are staged on first access; methods are lazy.
    Rider attributes are assembled at one row per rider, so the rides themselves need only two more
    joins. Each table is scanned for hot keys at most once, and only if a join needs them.
    """

    def __init__(
        self, read_table: Callable[[str], DataFrame], settings: Settings
    ) -> None:
        # List each source's files once, so all steps see the same snapshot even while new files arrive.
        self.read = cache(read_table)
        self._settings = settings
        self._staged_rides: DataFrame | None = None
        self._earlier: PreviousSnapshot | None = None

    def build_on(self, snapshot: PreviousSnapshot) -> None:
        """Compute first activations incrementally from a previous snapshot instead of from the full history."""
        self._earlier = snapshot

    def recent(self, source: str) -> DataFrame:
        """Return the rows of a dated source that were loaded since the ride cutoff."""
        return self.read(source).filter(loaded_since(self._settings.ride_cutoff))

    def loads(self) -> DataFrame:
        """Return each source's `signature`: a row count per load date, or a checksum if it has no `ds`."""

        def get_signature_terms(source: str) -> DataFrame:
            load_date, term = (
                (F.col("ds"), F.lit(1))
                if source in DATED_SOURCES
                else (F.lit(""), F.hash("*"))
            )
            return self.read(source).select(
                F.lit(source).alias("source"), load_date.alias("ds"), term.alias("term")
            )

        return (
            union_all(map(get_signature_terms, FACT_SOURCES))
            .groupBy("source", "ds")
            .agg(F.sum("term").alias("signature"))
        )

    def enterprise_ride_ids(self) -> DataFrame:
        """Return the ride IDs loaded into `enterprise_rides` since the cutoff."""
        return rides.enterprise_ride_ids(
            self.read("enterprise_rides"), self._settings.ride_cutoff
        )

    def valid_rides(self) -> DataFrame:
        """Return the deduplicated valid rides since the cutoff."""
        return rides.deduplicate_rides(
            rides.filter_valid_ride_records(
                self.read("rides"), self._settings.ride_cutoff
            )
        )

    def confirmed_rides(self) -> DataFrame:
        """Return the valid rides, excluding business rides with no matching enterprise record."""
        return rides.confirmed_rides(self.valid_rides(), self.enterprise_ride_ids())

    def program_tags(self) -> DataFrame:
        """Return the program user and program type of each ride tagged since the cutoff."""
        return rides.program_tags(
            self.read("program_rides"), self._settings.ride_cutoff
        )

    def tagged_rides(self) -> DataFrame:
        """Left join the confirmed rides to their program tags."""
        return self.confirmed_rides().join(self.program_tags(), "ride_id", "left")

    @property
    def staged_rides(self) -> DataFrame:
        """The staged tagged rides. If needed, access this before `program_usage` so that it reuses the staged data."""
        if self._staged_rides is None:
            self._staged_rides = stage(
                self.tagged_rides(), "tagged-rides", HIGH_COMPRESSION_CODEC
            )
        return self._staged_rides

    @cached_property
    def program_usage(self) -> DataFrame:
        """Business rides aggregated by rider and program: the only recent ride data that rider-level steps need."""
        tagged_df = (
            self.tagged_rides() if self._staged_rides is None else self._staged_rides
        )
        return stage(
            riders.program_usage(tagged_df), "program-usage", HIGH_COMPRESSION_CODEC
        )

    @cached_property
    def _ride_probes(self) -> dict[str, SkewProbe]:
        return build_skew_probes(self.staged_rides, "rider_id", PROGRAM_USER)

    @cached_property
    def _usage_probe(self) -> SkewProbe:
        return build_skew_probes(self.program_usage, PROGRAM_USER)[PROGRAM_USER]

    @cached_property
    def _record_probes(self) -> dict[str, SkewProbe]:
        history_df = self.read("enterprise_rides").filter(
            loaded_since(self._settings.history_cutoff)
        )
        return build_skew_probes(history_df, "passenger_key", "org_id")

    def program_activations(self) -> DataFrame:
        """Return each program user's first activation and its organisation."""
        tags_df = self.read("program_rides")
        enterprise_df = self.read("enterprise_rides")
        eligible_df = self.program_usage.select("rider_id").distinct()
        probe = self._record_probes["passenger_key"]
        cutoff = self._settings.history_cutoff
        if self._earlier is None:
            return programs.first_activations(
                tags_df, enterprise_df, eligible_df, cutoff, probe
            )
        # Reprocessing a ride is idempotent, so Bloom filter false positives do not need to be removed.
        ride_ids = stage(
            self._unsearched_rides(self._earlier, eligible_df),
            "unsearched-rides",
            HIGH_COMPRESSION_CODEC,
        )
        tags_df = split_by_bloom_filter(tags_df, ride_ids).possible
        enterprise_df = split_by_bloom_filter(enterprise_df, ride_ids).possible
        incremental_df = programs.first_activations(
            tags_df, enterprise_df, eligible_df, cutoff, probe
        )
        return programs.merge_first_activations(self._earlier.directory, incremental_df)

    def _unsearched_rides(
        self, snapshot: PreviousSnapshot, eligible_df: DataFrame
    ) -> DataFrame:
        """Return a superset of the ride IDs that can change an activation: new tag, new record or newly eligible rider."""
        tags_df = self.read("program_rides")
        enterprise_df = self.read("enterprise_rides")
        newly_eligible_df = eligible_df.join(
            snapshot.profiles, "rider_id", "left_anti"
        ).toDF("passenger_key")
        is_new = F.col("ds").isin(snapshot.new_days)
        candidate_dfs = [
            tags_df.filter(is_new),
            enterprise_df.filter(is_new),
            split_by_bloom_filter(enterprise_df, newly_eligible_df).possible,
        ]
        return union_all(df.select("ride_id") for df in candidate_dfs).distinct()

    @cached_property
    def program_directory(self) -> DataFrame:
        """The first activations with their organisation's reward eligibility."""
        activations_df = self.program_activations()
        probe = self._record_probes["org_id"]
        return stage(
            programs.program_directory(activations_df, self.read("orgs"), probe),
            "programs",
            HIGH_COMPRESSION_CODEC,
        )

    def with_program(
        self, df: DataFrame, spread_by: str, probe: SkewProbe | None = None
    ) -> DataFrame:
        """Add each row's program activation time and cleaned type. Uses the `program_usage` skew probe by default."""
        types_since = self._settings.program_types_since
        return programs.with_program(
            df,
            self.program_directory,
            types_since,
            spread_by,
            probe or self._usage_probe,
        )

    def first_business_rides(self) -> DataFrame:
        """Return each rider's first business ride since the history cutoff."""
        return riders.first_business_rides(
            self.read("rides"), self._settings.history_cutoff
        )

    def rider_profiles(self) -> DataFrame:
        """Return the most used program and the segments of each eligible rider in the `riders` table."""
        usage_df = self.program_usage
        first_rides_df = self.first_business_rides()
        riders_df = self.read("riders")
        directory_df = self.program_directory
        return riders.rider_profiles(
            usage_df,
            first_rides_df,
            riders_df,
            directory_df,
            self._settings,
            self._usage_probe,
        )

    @cached_property
    def fact_profiles(self) -> DataFrame:
        """All rider-level attributes of the fact table."""
        creation_times_df = programs.get_creation_times(
            self.read("program_user_events"), self._settings.event_cutoff
        )
        profiles_df = riders.with_creation_time(
            self.rider_profiles(), creation_times_df, self._usage_probe
        )
        return stage(
            profiles_df.drop("count_rides"), "rider-profiles", HIGH_COMPRESSION_CODEC
        )

    def ride_union(self) -> DataFrame:
        """Return the confirmed business rides plus the personal rides of eligible riders."""
        return rides.union_rider_rides(
            self.staged_rides, rides.eligible_riders(self.staged_rides)
        )

    def fact_rides(self) -> DataFrame:
        """Return the fact table's rides with only their ride-level columns and tags."""
        eligible_df = rides.eligible_riders(self.staged_rides).join(
            self.read("riders"), "rider_id", "left_semi"
        )
        return rides.filter_by_riders(self.staged_rides, eligible_df)

    def program_rides(self) -> DataFrame:
        """Return the fact table's business rides, enriched with each ride's program attributes."""
        business_rides_df = rides.filter_by_riders(
            rides.business_rides(self.staged_rides), self.read("riders")
        )
        return self.with_program(
            business_rides_df, "ride_id", self._ride_probes[PROGRAM_USER]
        )

    def rider_rides(self) -> DataFrame:
        """Return the fact table's rides, enriched with rider attributes except creation times."""
        tagged_df = self.staged_rides
        probe = self._ride_probes["rider_id"]
        return riders.with_profiles(
            tagged_df, self.rider_profiles(), self._settings.launch, probe
        )

    def ride_fact(self, ride_ids: DataFrame | None = None) -> DataFrame:
        """Build the ride fact, optionally for distinct `ride_ids` only. Both creation times come from the most used program."""
        population = self if ride_ids is None else self._only(ride_ids)
        tagged_df = population.staged_rides
        probes = population._ride_probes
        settings = self._settings
        profiles_df = (
            self.fact_profiles
            if population is self
            else split_by_bloom_filter(
                self.fact_profiles, tagged_df.select("rider_id")
            ).possible
        )
        fact_df = riders.with_profiles(
            tagged_df, profiles_df, settings.launch, probes["rider_id"]
        )
        fact_df = riders.with_ride_program(
            fact_df,
            self.program_directory,
            settings.program_types_since,
            probes[PROGRAM_USER],
        )
        return fact_df.withColumn("bp_created_at", F.col("most_used_bp_created_at"))

    def _only(self, ride_ids: DataFrame) -> "Population":
        def read_filtered(source: str) -> DataFrame:
            return among(
                self.recent(source), ride_ids, spread_by=salt_with_input_split("ds")
            )

        return Population(read_filtered, self._settings)
