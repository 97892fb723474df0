"""Entry point for a launch study: its sources, output tables and the DataFrames shared across analyses."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import cached_property
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegain.causal import panel
from ridegain.errors import StaleTableError
from ridegain.jobs.lifts import get_current_lifts
from ridegain.models import linear
from ridegain.operators import (
    activations,
    attribution,
    incrementality,
    riders,
    rides,
    weekly_rides,
)
from ridegain.operators.activations import BY_TYPE
from ridegain.outputs import Outputs
from ridegain.population import DATED_SOURCES, Population
from ridegain.settings import DEFAULTS, Settings
from ridegain.sources.scratch import create_scratch_dir, stage
from ridegain.sources.warehouse import Warehouse

# Signature delta by source and load date. For a dated source, this is the number of rows added.
LoadChanges = dict[str, dict[str, int]]


class Study:
    """Wires the operators to their inputs.

    Analyses read the stored ride fact table and lift lookup if they exist in the output directory. Otherwise they
    derive only the fact columns they need from the raw tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        known_at: date | None = None,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.warehouse = Warehouse(spark, str(data_dir).rstrip("/"), known_at)
        self.population = Population(self.warehouse.read, settings)
        self._output_dir = settings.output_dir
        self._checked_facts: dict[str, DataFrame] = {}
        self._lock = RLock()

    @property
    def outputs(self) -> Outputs:
        """The output tables. If no output directory is set, a scratch directory is created on first access."""
        with self._lock:
            self._output_dir = self._output_dir or create_scratch_dir(
                self.spark, "outputs"
            )
        return Outputs(
            self.spark, self._output_dir, fact_definition=self.settings.fact_definition
        )

    def as_of(self, load_date: date, run_date: date | None = None) -> "Study":
        """Return a point-in-time study of rows loaded through `load_date`, with no stored outputs or publish targets."""
        cleared_destinations = dict.fromkeys(
            ["output_dir", "fact_table", "report_table"]
        )
        settings = replace(
            self.settings,
            run_date=run_date or self.settings.run_date,
            **cleared_destinations,
        )
        return Study(self.spark, self.warehouse.root, settings, known_at=load_date)

    def load_changes(self) -> LoadChanges:
        """Return the source changes since the fact table was stored.

        The result has at most one entry per source and load date, so it is safe to collect.
        """
        stored_loads = self.outputs.ride_fact().read_beside("loads")
        combined = self.population.loads().unionByName(
            stored_loads.withColumn("signature", -F.col("signature"))
        )
        deltas = (
            combined.groupBy("source", "ds")
            .agg(F.sum("signature").alias("change"))
            .filter(F.col("change") != 0)
        )
        changes: LoadChanges = {}
        for source, load_date, change in deltas.collect():
            changes.setdefault(source, {})[load_date] = change
        return changes

    def has_stored_fact(self) -> bool:
        """Return whether the ride fact table has been stored."""
        return self._output_dir is not None and self.outputs.ride_fact().exists()

    def stored_fact(self) -> DataFrame:
        """Return the stored ride fact table.

        Raises:
            StaleTableError: If the table was built before a source had loads past the report end date, and the
                sources have changed since. Empty weeks alone do not make it stale.
        """
        table = self.outputs.ride_fact()
        with self._lock:
            if (version := table.version()) not in self._checked_facts:
                later_loads = table.read_beside("loads").filter(
                    F.col("ds") > self.settings.report_end.isoformat()
                )
                covered_sources = {source for source, _, _ in later_loads.collect()}
                if covered_sources != set(DATED_SOURCES) and (
                    changes := self.load_changes()
                ):
                    raise StaleTableError(
                        f"{table.path} does not cover the report's end, {self.settings.report_end}, and "
                        f"{', '.join(sorted(changes))} changed since it was stored; run ride_fact_refresh"
                    )
                self._checked_facts[version] = table.read()
            return self._checked_facts[version]

    def _stored_fact_or(self, fallback: Callable[[], DataFrame]) -> DataFrame:
        return self.stored_fact() if self.has_stored_fact() else fallback()

    def program_directory(self) -> DataFrame:
        """Return each program user's activation and organisation, from the same snapshot as the fact table."""
        if self.has_stored_fact():
            return self.outputs.ride_fact().read_beside("programs")
        return self.population.program_directory

    def fact_rides(self) -> DataFrame:
        """Return the fact table's rides with their ride-level columns."""
        return self._stored_fact_or(self.population.fact_rides)

    def rider_rides(self) -> DataFrame:
        """Return the fact table's rides with their rider attributes."""
        return self._stored_fact_or(self.population.rider_rides)

    def program_rides(self) -> DataFrame:
        """Return the fact table's business rides with the attributes of each ride's program."""
        return rides.business_rides(self._stored_fact_or(self.population.program_rides))

    def home_regions(self) -> DataFrame:
        """Return the region with the most business rides for each rider."""
        return riders.home_regions(
            self._stored_fact_or(lambda: self.population.staged_rides)
        )

    def latest_activations(self) -> DataFrame:
        """Return each rider's most recently activated program."""
        if self.has_stored_fact():
            program_usage = self.program_rides()
        else:
            program_usage = self.population.with_program(
                self.population.program_usage, spread_by="rider_id"
            )
        return activations.latest_activations(
            program_usage, self.warehouse.read("riders")
        )

    def activation_matrix(self) -> DataFrame:
        """Return weekly activation counts by activation type."""
        return activations.activation_matrix(
            activations.count_weekly_activations(self.latest_activations())
        )

    @cached_property
    def activation_series(self) -> DataFrame:
        """The activation matrix, staged for the jobs that read it several times."""
        return stage(self.activation_matrix(), "activation-series")

    def regional_series(self) -> DataFrame:
        """Return weekly activation counts by home region and activation type."""
        return activations.regional_series(
            self.home_regions(), self.latest_activations(), self.settings
        )

    def linear_predictions(self) -> DataFrame:
        """Return the activation matrix with the linear counterfactual."""
        return linear.predict(self.activation_matrix(), BY_TYPE, self.settings.launch)

    def linear_excess(self) -> DataFrame:
        """Return managed activations in excess of the linear counterfactual."""
        return incrementality.compute_excess_activations(
            self.linear_predictions(), BY_TYPE, self.settings.launch
        )

    def lifts(self) -> DataFrame:
        """Return the current weekly lifts, including any corrections to the stored lookup."""
        return get_current_lifts(
            self.warehouse.read("lift_entries"),
            self.outputs if self._output_dir else None,
        )

    def counted_rides(self) -> DataFrame:
        """Return the rides counted in the report."""
        return weekly_rides.counted_rides(self.rider_rides(), self.settings)

    def weighted_rides(self) -> DataFrame:
        """Return the counted rides with each ride's incremental fraction under the linear counterfactual."""
        return attribution.with_weights(
            self.counted_rides(), self.lifts(), self.linear_excess()
        )

    def weekly_rides(self) -> DataFrame:
        """Return ride counts per segment for every week from the launch to the report end date."""
        counts = weekly_rides.count_weekly_rides(self.counted_rides())
        return weekly_rides.fill_missing_weeks(
            counts, self.settings.launch, self.settings.report_end
        )

    def report_weeks(self) -> DataFrame:
        """Return the weekly ride counts pivoted to one row per week."""
        return incrementality.pivot_segments(self.weekly_rides(), self.settings.launch)

    def panel_rides(self) -> DataFrame:
        """Return the rides of riders eligible for the pre/post-launch comparison."""
        return panel.panel_rides(self.rider_rides(), self.settings)

    def panel_totals(self, *extra_aggs: Column) -> DataFrame:
        """Return each panel rider's pre- and post-launch ride totals, plus any `extra_aggs`."""
        return panel.aggregate_rider_totals(
            self.panel_rides(), self.settings, *extra_aggs
        )
