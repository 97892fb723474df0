"""Schemas and storage layouts for all job output tables."""

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from ridegain.functions.calendar import RIDE_WEEK
from ridegain.models.autoregressive import MODEL_SCHEMA
from ridegain.operators.incrementality import REPORT_COLUMNS
from ridegain.sources.store import CsvTable, StoredTable

RIDE_FACT_SCHEMA = """
    rider_id bigint, ride_id bigint, ds date, requested_at timestamp, ride_request_region string,
    is_business_ride boolean, business_program_user_id bigint, business_program_type string,
    business_program_type_cleaned string, most_used_business_program_user_id bigint,
    most_used_business_program_type string, most_used_business_program_type_cleaned string,
    signed_up_at timestamp, bp_created_at timestamp, bp_activated_at timestamp,
    most_used_bp_created_at timestamp, most_used_bp_activated_at timestamp,
    has_signed_up_after_launch boolean, has_requested_after_launch boolean, user_type string,
    sub_user_type string, user_first_bp_activated_at timestamp
"""
MOST_USED_PROGRAM_FIELDS = """
    most_used_business_program_user_id bigint, most_used_business_program_type string,
    most_used_business_program_type_cleaned string
"""
FACT_INTERMEDIATE_SCHEMAS = {
    "profiles": f"""
        rider_id bigint, {MOST_USED_PROGRAM_FIELDS}, most_used_bp_created_at timestamp, most_used_bp_activated_at timestamp,
        signed_up_at timestamp, user_first_bp_activated_at timestamp, user_type string, sub_user_type string
    """,
    "programs": """
        business_program_user_id bigint, first_activated_at timestamp, org_id bigint, bp_rewards_eligible string
    """,
    "loads": "source string, ds string, signature bigint",
}
PROGRAM_HISTORY_SCHEMA = f"rider_id bigint, valid_from date, valid_to date, {MOST_USED_PROGRAM_FIELDS}, business_rides bigint"
DROPPED_RIDES_SCHEMA = "ride_id bigint, rider_id bigint, is_business_ride boolean, load_date date, outcome string"

LIFT_FIELDS = "pre_existing_rider_lift double, new_rider_pp_lift double"
RAW_LIFTS_SCHEMA = (
    f"week_num int, year_num int, starting_week_date string, {LIFT_FIELDS}"
)
LIFT_LOOKUP_SCHEMA = f"starting_week_date date, week_num int, year_num int, {LIFT_FIELDS}, entry_id bigint"
INVALID_LIFTS_SCHEMA = f"entry_id bigint, {RAW_LIFTS_SCHEMA}, reason string"

LEDGER_CSV_SCHEMA = "week_starting_date date, week_num int, year_num int, user_type string, num_rides bigint"
LEDGER_SCHEMA = "week_starting_date date, user_type string, num_rides bigint, first_num_rides bigint, restated boolean"

ACTIVATIONS_SCHEMA = """
    activation_type string, week date, managed bigint, organic bigint, pre_btp bigint, other_types bigint
"""
LINEAR_MODELS_SCHEMA = "activation_type string, slope double, intercept double, train_weeks bigint, last_train_week date"
FORECAST_SCHEMA = "week date, managed bigint, predicted_managed {predicted}"
EXCESS_SCHEMA = f"activation_type string, {FORECAST_SCHEMA}, addl_activations bigint, perc_addl_activations double"

# All other report columns are ride counts and default to bigint.
REPORT_TYPES = {
    **dict.fromkeys(["week_num", "year_num", "post_reward_week_num"], "int"),
    **dict.fromkeys(
        ["pre_existing_rider_lift", "new_rider_pp_lift", "progress_t_target"], "double"
    ),
    "starting_week_date": "date",
}
REPORT_SCHEMA = ", ".join(
    f"{column} {REPORT_TYPES.get(column, 'bigint')}" for column in REPORT_COLUMNS
)
UNROUNDED_REPORT_SCHEMA = """
    starting_week_date date, total_observed_rides bigint, pp_share double, np_share double,
    pre_existing_incr_rides double, pp_incre_rides double, np_incre_rides double, total_incre_rides double,
    cum_total_incre_rides double, progress_t_target double
"""


@dataclass(frozen=True)
class Outputs:
    """Catalog of the output tables under a root directory.

    Table versions written through it are tagged with `label`. If `fact_definition` is set, a ride fact
    table built with a different launch date or cutoffs is rejected.
    """

    spark: SparkSession
    root: str
    label: str = ""
    fact_definition: str = ""

    def table(self, name: str, schema: str, **layout: list[str]) -> StoredTable:
        """Return a Parquet table under the root directory."""
        return StoredTable(
            self.spark, f"{self.root}/{name}", schema, label=self.label, **layout
        )

    def csv(self, name: str, schema: str, order_by: str) -> CsvTable:
        """Return a CSV table under the root directory."""
        return CsvTable(
            self.spark,
            f"{self.root}/{name}_csv",
            schema,
            order_by=[order_by],
            label=self.label,
        )

    def ride_fact(self) -> StoredTable:
        """Return the fact table, with one row per ride taken by a business rider.

        Partitioning by `ride_week` (null for rides without a timestamp) enables partition pruning.
        Sorting by `is_business_ride` and `ds` enables data skipping within the Parquet files.
        """
        layout = {
            "keys": ["ride_id"],
            "partition_by": [RIDE_WEEK],
            "order_by": ["is_business_ride", "ds"],
        }
        table = self.table(
            "ride_fact", f"{RIDE_FACT_SCHEMA}, {RIDE_WEEK} date", **layout
        )
        return replace(
            table, definition=self.fact_definition, beside=FACT_INTERMEDIATE_SCHEMAS
        )

    def program_history(self) -> StoredTable:
        """Return the type 2 history table of each rider's most used program."""
        return self.table(
            "program_history",
            PROGRAM_HISTORY_SCHEMA,
            order_by=["rider_id", "valid_from"],
        )

    def dropped_rides(self) -> StoredTable:
        """Return the quarantine table for rides since the cutoff that are excluded from the fact table."""
        return self.table("dropped_rides", DROPPED_RIDES_SCHEMA)

    def lift_log_csv(self) -> CsvTable:
        """Return the CSV log of distinct raw lift entries."""
        return self.csv("lift_log", RAW_LIFTS_SCHEMA, "starting_week_date")

    def logged_entries(self) -> StoredTable:
        """Return the table of entry IDs already ingested into the lift log."""
        return self.table("logged_lift_entries", "entry_id bigint")

    def lift_lookup(self) -> CsvTable:
        """Return the lookup of current weekly lifts used by every report. It may be edited manually."""
        return self.csv("lift_lookup", LIFT_LOOKUP_SCHEMA, "starting_week_date")

    def merged_entries(self) -> StoredTable:
        """Return the table of the latest entry per week merged into the lift lookup."""
        return self.table("merged_lift_entries", LIFT_LOOKUP_SCHEMA)

    def invalid_lifts(self) -> StoredTable:
        """Return the quarantine table for invalid lift entries."""
        return self.table("invalid_lifts", INVALID_LIFTS_SCHEMA)

    def ledger_csv(self) -> CsvTable:
        """Return the CSV history of all reported counts per week and segment."""
        return self.csv("segment_ledger", LEDGER_CSV_SCHEMA, "week_starting_date")

    def ledger(self) -> StoredTable:
        """Return the table of first and latest counts per week and segment."""
        return self.table(
            "segment_ledger", LEDGER_SCHEMA, keys=["week_starting_date", "user_type"]
        )

    def seasonal_profile_csv(self, count_column: str) -> CsvTable:
        """Return the CSV of ride counts and shares by week of year."""
        return self.csv(
            "seasonal_profile",
            f"ride_week int, {count_column} bigint, pct_of_total double",
            "ride_week",
        )

    def activations(self) -> StoredTable:
        """Return the weekly activation series table."""
        return self.table("activations", ACTIVATIONS_SCHEMA)

    def linear_models(self) -> StoredTable:
        """Return the table of linear models per activation type."""
        return self.table("linear_models", LINEAR_MODELS_SCHEMA)

    def ar_models(self) -> StoredTable:
        """Return the table of autoregressive models per activation type."""
        return self.table("ar_models", f"activation_type string, {MODEL_SCHEMA}")

    def regional_ar_models(self) -> StoredTable:
        """Return the table of autoregressive models per region and activation type."""
        return self.table(
            "regional_ar_models",
            f"home_region string, activation_type string, {MODEL_SCHEMA}",
        )

    def donor_weights(self) -> StoredTable:
        """Return the table of synthetic control weights per donor region."""
        return self.table("donor_weights", "home_region string, weight double")

    def forecasts(self, rounded: bool = True) -> StoredTable:
        """Return the table of counterfactual and excess activations since launch."""
        return self.table(
            _resolve_table_name("forecasts", rounded),
            _resolve_prediction_schema(EXCESS_SCHEMA, rounded),
        )

    def forecast_csv(self, activation_type: str, rounded: bool = True) -> CsvTable:
        """Return the CSV of actual and counterfactual activations for one activation type."""
        name = _resolve_table_name(f"{activation_type.lower()}_forecast", rounded)
        return self.csv(
            name, _resolve_prediction_schema(FORECAST_SCHEMA, rounded), "week"
        )

    def report(self, rounded: bool = True) -> StoredTable:
        """Return the weekly report table."""
        return self.table(
            _resolve_table_name("report", rounded),
            REPORT_SCHEMA if rounded else UNROUNDED_REPORT_SCHEMA,
        )

    def report_csv(self, rounded: bool = True) -> CsvTable:
        """Return the weekly report CSV, sorted by week."""
        return self.csv(
            _resolve_table_name("report", rounded),
            self.report(rounded).schema,
            "starting_week_date",
        )


def _resolve_table_name(name: str, rounded: bool) -> str:
    return name if rounded else f"unrounded_{name}"


def _resolve_prediction_schema(schema: str, rounded: bool) -> str:
    return schema.format(predicted="bigint" if rounded else "double")
