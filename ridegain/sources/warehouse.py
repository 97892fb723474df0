"""Read the ride service's raw tables with declared schemas."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ridegain.errors import SchemaError
from ridegain.session import get_shuffle_partitions
from ridegain.sources.files import Location

# `ds` is the row's load date, formatted as yyyy-MM-dd. It may be a partition column.
SCHEMAS = {
    "rides": {
        "ride_id": "bigint",
        "rider_id": "bigint",
        "requested_at": "timestamp",
        "ride_request_region": "string",
        "ride_status": "string",
        "is_business_ride": "boolean",
        "is_concierge_ride": "boolean",
        "rider_payment_usd": "double",
        "ds": "string",
    },
    "enterprise_rides": {
        "ride_id": "bigint",
        "org_id": "bigint",
        "passenger_key": "bigint",
        "requested_at": "timestamp",
        "status": "string",
        "ds": "string",
    },
    "program_rides": {
        "ride_id": "bigint",
        "business_program_user_id": "bigint",
        "business_program_type": "string",
        "ds": "string",
    },
    "ride_financials": {
        "ride_id": "bigint",
        "bookings": "double",
        "net_revenue": "double",
        "post_marketing_margin": "double",
        "ds": "string",
    },
    "program_user_events": {
        "event_id": "bigint",
        "program_user_id": "bigint",
        "event_type": "string",
        "occurred_at": "timestamp",
        "changed_fields": "string",
        "ds": "string",
    },
    "riders": {
        "rider_id": "bigint",
        "signup_at": "timestamp",
        "first_ride_finished_at": "timestamp",
    },
    "program_users": {
        "bp_user_id": "bigint",
        "org_id": "bigint",
        "account_id": "bigint",
    },
    "orgs": {"org_id": "bigint", "bp_rewards_eligible": "string"},
    "org_segments": {"org_id": "bigint", "sales_segment": "string"},
    "lift_entries": {
        "entry_id": "bigint",
        "week_num": "int",
        "year_num": "int",
        "starting_week_date": "string",
        "pre_existing_rider_lift": "double",
        "new_rider_pp_lift": "double",
    },
}

CATALOG_PREFIX = "catalog:"

# Stored types that can be read losslessly as the declared type.
TYPE_COERCIONS = {"int": "bigint", "float": "double", "timestamp_ntz": "timestamp"}

# Process a backlog in micro-batches of one wave of tasks each, so an interruption loses at most one batch of work.
BATCH_BYTES_PER_PARTITION = 128 * 1024**2
# By default a stream would silently skip a file that is a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def _get_schema_ddl(table: str) -> str:
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table].items()
    )


def _cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    return df.select(
        *(F.col(column).cast(data_type) for column, data_type in SCHEMAS[table].items())
    )


@dataclass(frozen=True)
class Warehouse:
    """Source tables in a database, or in a directory with one `<table>.parquet` file or directory per table.

    A `root` of the form `catalog:<database>` reads tables or views from the Spark catalog.
    If `known_at` is set, rows loaded after that date are excluded; tables without `ds` are read in full.
    """

    spark: SparkSession
    root: str
    known_at: date | None = None

    def read(self, table: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self._load(self.spark.read, table, self._place(table))

    def stream(self, table: str) -> DataFrame:
        """Read a table's existing and newly arriving files as a streaming DataFrame."""
        location = self._place(table)
        if self._is_single_file(table):
            # The file stream source requires a directory or a glob, so match a single file with a glob.
            location = f"{location[:-1]}[{location[-1]}]"
        batch_bytes = BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(self.spark)
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
        )
        return self._load(reader, table, location)

    def has(self, table: str) -> bool:
        """Return whether a table exists."""
        location = self._place(table)
        return (
            self.spark.catalog.tableExists(location)
            if self._is_catalog()
            else Location(self.spark, location).exists()
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a manually maintained table, creating it if needed."""
        if self._is_single_file(table):
            raise ValueError(
                f"{self._place(table)} is a single file, to which nothing can be added"
            )
        writer = _cast_to_schema(df, table).write.mode("append")
        save = writer.saveAsTable if self._is_catalog() else writer.parquet
        save(self._place(table))

    def check_schemas(self, tables: Iterable[str]) -> None:
        """Raise `SchemaError` on a schema mismatch; a column missing from a file would otherwise be read as all null."""
        errors = [error for table in tables for error in self._schema_problems(table)]
        if errors:
            raise SchemaError("; ".join(errors))

    def _schema_problems(self, table: str) -> list[str]:
        load = self.spark.table if self._is_catalog() else self.spark.read.parquet
        try:
            stored_df = load(self._place(table))
        except AnalysisException as error:
            return [f"{table} cannot be read ({error.getCondition()})"]
        actual_types = dict(stored_df.dtypes)
        # Spark infers `ds` partition values as dates, but the directory names can still be read as strings.
        if actual_types.get("ds") == "date" and (
            self._is_catalog() or "/ds=" in stored_df.inputFiles()[0]
        ):
            actual_types["ds"] = "string"
        return [
            f"{table}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in SCHEMAS[table].items()
            if expected_type
            not in (
                actual_types.get(column),
                TYPE_COERCIONS.get(actual_types.get(column)),
            )
        ]

    def _is_catalog(self) -> bool:
        return str(self.root).startswith(CATALOG_PREFIX)

    def _is_single_file(self, table: str) -> bool:
        return (
            not self._is_catalog()
            and Location(self.spark, self._place(table)).is_file()
        )

    def _place(self, table: str) -> str:
        return (
            f"{self.root.removeprefix(CATALOG_PREFIX)}.{table}"
            if self._is_catalog()
            else f"{self.root}/{table}.parquet"
        )

    def _load(
        self, reader: DataFrameReader | DataStreamReader, table: str, location: str
    ) -> DataFrame:
        if self._is_catalog():
            df = _cast_to_schema(reader.table(location), table)
        else:
            df = reader.schema(_get_schema_ddl(table)).parquet(location)
        if self.known_at is None or "ds" not in SCHEMAS[table]:
            return df
        return df.filter(F.col("ds") <= self.known_at.isoformat())
