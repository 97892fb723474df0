"""Build source tables for tests. All rows are synthetic."""

import random
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ridegain.sources.warehouse import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def append_rows(data_dir, table, records):
    """Append records to a table as a new Parquet file and return its path. Missing columns are null."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [
            (column, ARROW_TYPES[data_type])
            for column, data_type in SCHEMAS[table].items()
        ]
    )
    file_path = table_dir / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), file_path)
    return file_path


def write_tables(data_dir, **tables):
    """Write every source table and return the data directory. Tables not provided are written empty."""
    for table in SCHEMAS:
        append_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


class RideScenario:
    """Builder for small, hand-written scenarios. Rides default to valid, confirmed business rides."""

    def __init__(self):
        self.tables = {table: [] for table in SCHEMAS}

    def add(self, table, **row):
        self.tables[table].append(row)

    def rider(self, rider_id, signup="2020-01-01", first_ride="2020-01-02"):
        timestamps = {
            "signup_at": signup and parse_utc(signup),
            "first_ride_finished_at": first_ride and parse_utc(first_ride),
        }
        self.add("riders", rider_id=rider_id, **timestamps)

    def ride(
        self,
        rider_id,
        request_time,
        user=None,
        kind="organic",
        org=None,
        confirmed=True,
        **overrides,
    ):
        """Add a ride, plus an enterprise record if confirmed and a program tag if user is set. Return the ride ID."""
        ride_id = len(self.tables["rides"]) + 1
        ride = {
            "ride_id": ride_id,
            "rider_id": rider_id,
            "requested_at": request_time and parse_utc(request_time),
            "ride_request_region": "north",
            "ride_status": "finished",
            "is_business_ride": True,
            "is_concierge_ride": False,
            "rider_payment_usd": 10.0,
            "ds": request_time and request_time[:10],
        } | overrides
        self.add("rides", **ride)
        common_fields = {"ride_id": ride_id, "ds": ride["ds"]}
        if confirmed:
            enterprise_fields = {
                "passenger_key": rider_id,
                "requested_at": ride["requested_at"],
                "status": "finished",
            }
            self.add(
                "enterprise_rides", org_id=org, **enterprise_fields, **common_fields
            )
        if user is not None:
            self.add(
                "program_rides",
                business_program_user_id=user,
                business_program_type=kind,
                **common_fields,
            )
        return ride_id

    def write(self, data_dir):
        return write_tables(data_dir, **self.tables)


# Dates on which a business rule changes. Timestamps are sampled at, just before and just after midnight on each.
BOUNDARY_DATES = [
    "2017-01-01",
    "2021-05-01",
    "2021-08-12",
    "2023-01-02",
    "2024-12-30",
    "2025-01-01",
    "2025-03-03",
    "2025-08-04",
    "2025-08-10",
    "2025-11-03",
    "2025-12-29",
    "2026-01-04",
    "2026-01-05",
]
MAX_TIMESTAMP = parse_utc("2026-01-06T23:00")
REGIONS = (
    ["north"] * 6
    + ["south"] * 3
    + ["east", "North", " north ", "", "süd", "～", "\U0001f695", None]
)
PROGRAM_TYPES = (
    ["autopay"] * 5
    + ["manual expense"] * 3
    + ["organic"] * 4
    + ["guest pass", "Autopay", "", None, None]
)


class _EdgeCaseRowGenerator:
    """Generate random rows with frequent nulls, ties, duplicates, conflicts, late arrivals and boundary timestamps."""

    def __init__(self, seed, riders):
        self.random = random.Random(seed)
        self.riders = riders
        self.tables = {table: [] for table in SCHEMAS}

    def mostly(self, default, *alternatives):
        return (
            default
            if self.random.random() < 0.93
            else self.random.choice([None, *alternatives])
        )

    def time_after(self, start):
        boundaries = [
            parse_utc(day) for day in BOUNDARY_DATES if parse_utc(day) > start
        ]
        if boundaries and self.random.random() < 0.15:
            return self.random.choice(boundaries) + timedelta(
                microseconds=self.random.choice([-1, 0, 0, 1])
            )
        start = (
            max(start, parse_utc("2025-01-01")) if self.random.random() < 0.6 else start
        )
        return start + timedelta(
            hours=6 * self.random.randint(0, max(0, (MAX_TIMESTAMP - start).days * 4))
        )

    def load_day(self, event_time):
        delay = timedelta(days=self.random.choice([0] * 12 + [-1, 1, 9, 40]))
        return min(event_time + delay, MAX_TIMESTAMP).date().isoformat()

    def repeated(self, table, **row):
        self.tables[table] += [row] * self.random.choice([1] * 9 + [3])

    def add_ride(self, ride_id, rider_id, request_time):
        choice, mostly = self.random.choice, self.mostly
        user_id = 2 * rider_id + choice([0, 0, 1])
        program_type = random.Random(user_id).choice(PROGRAM_TYPES)
        org_id = user_id % 13
        is_business = choice([True, True, False])
        self.repeated(
            "rides",
            ride_id=ride_id,
            rider_id=mostly(rider_id),
            requested_at=mostly(request_time),
            ride_request_region=choice(
                [random.Random(rider_id).choice(REGIONS), choice(REGIONS)]
            ),
            ride_status=mostly("finished", "Finished", "finished ", "canceled"),
            is_business_ride=mostly(is_business),
            is_concierge_ride=mostly(False, True),
            rider_payment_usd=mostly(self.random.randint(100, 9000) / 100, 0.0, -4.5),
            ds=self.load_day(request_time),
        )
        row_count_choices = [0] + [1] * 8 + [2, 3] if is_business else [0] * 9 + [1]
        for _ in range(choice(row_count_choices)):
            self.repeated(
                "enterprise_rides",
                ride_id=choice([ride_id] * 30 + [-ride_id]),
                org_id=mostly(org_id, org_id + 1, -1),
                passenger_key=mostly(rider_id, rider_id + 1),
                requested_at=mostly(request_time, request_time - timedelta(days=2)),
                status=mostly("finished", "canceled"),
                ds=self.load_day(request_time),
            )
        for _ in range(choice(row_count_choices)):
            program_fields = {
                "business_program_user_id": mostly(user_id, user_id + 2),
                "business_program_type": mostly(program_type, "organic"),
            }
            self.repeated(
                "program_rides",
                ride_id=ride_id,
                ds=self.load_day(request_time),
                **program_fields,
            )
        for _ in range(choice([0, 1, 1, 2])):
            amount_columns = ("bookings", "net_revenue", "post_marketing_margin")
            amounts = {
                column: mostly(self.random.randint(-500, 5000) / 100)
                for column in amount_columns
            }
            self.repeated(
                "ride_financials",
                ride_id=ride_id,
                ds=self.load_day(request_time),
                **amounts,
            )

    def add_rider(self, rider_id):
        choice, mostly = self.random.choice, self.mostly
        start = self.time_after(
            parse_utc(choice(["2021-01-04", "2021-01-04", "2023-06-05", "2025-08-03"]))
        )
        start = parse_utc("2021-02-01") if rider_id == 0 else start
        if rider_id % 23 != 22:
            first_ride = start - choice(
                [
                    timedelta(hours=24),
                    timedelta(hours=24, microseconds=-1),
                    timedelta(days=90),
                ]
            )
            signup = choice(
                [
                    start - timedelta(minutes=90),
                    start + timedelta(minutes=90),
                    parse_utc("2019-05-05"),
                ]
            )
            self.tables["riders"].append(
                {
                    "rider_id": rider_id,
                    "signup_at": mostly(signup),
                    "first_ride_finished_at": mostly(first_ride),
                }
            )
        # Skew the data: the first rider accounts for about a third of all rides.
        for ride_index in range(
            4 * self.riders if rider_id == 0 else choice([1, 2, 4, 8, 12, 20])
        ):
            self.add_ride(
                1 + rider_id + ride_index * self.riders,
                rider_id,
                self.time_after(start) if ride_index else start,
            )
        for user_id in (2 * rider_id, 2 * rider_id + 1):
            for event_index in range(choice([0, 1, 2, 4])):
                event_time = start - timedelta(
                    hours=choice([-5, 0, 0, 168, 169, 672, 673, 60_000])
                )
                event = {
                    "event_type": mostly(choice(["created", "updated"])),
                    "changed_fields": choice([None, "", "a,b"]),
                }
                ids = {
                    "event_id": 10 * user_id + event_index,
                    "program_user_id": mostly(user_id),
                }
                self.repeated(
                    "program_user_events",
                    occurred_at=mostly(event_time),
                    ds=self.load_day(event_time),
                    **ids,
                    **event,
                )
            for _ in range(choice([0, 1, 1, 2])):
                account_id = mostly(self.random.randint(1, 50))
                self.repeated(
                    "program_users",
                    bp_user_id=user_id,
                    org_id=account_id and account_id % 14,
                    account_id=account_id,
                )

    def add_org(self, org_id):
        eligibility = ["Eligible"] * 8 + [
            "eligible",
            "Ineligible",
            "Under review",
            None,
        ]
        self.tables["orgs"].append(
            {"org_id": org_id, "bp_rewards_eligible": eligibility[org_id]}
        )
        for _ in range(self.random.choice([0, 1, 1, 2])):
            self.repeated(
                "org_segments",
                org_id=org_id,
                sales_segment=self.random.choice(["large", "Large", None]),
            )

    def add_lift_entry(self, entry_id):
        monday = parse_utc("2025-08-04").date() + timedelta(
            weeks=self.random.randint(0, 22)
        )
        malformed_dates = [
            f" {monday}",
            f"{monday}\n",
            f"{monday:%m/%d/%Y}",
            str(monday + timedelta(days=1)),
        ]
        malformed_dates += ["2025-09-31", "2025-8-4", "", '"a,b"']
        edge_case_lifts = [None, 0.0, -1.0, -0.5, 1.0, float("inf"), float("nan")]

        def maybe_corrupt(value, alternatives):
            return (
                value
                if self.random.random() < 0.85
                else self.random.choice(alternatives)
            )

        self.tables["lift_entries"].append(
            {
                "entry_id": entry_id,
                "week_num": self.mostly(monday.isocalendar().week, 1),
                "year_num": self.mostly(monday.isocalendar().year, 2026),
                "starting_week_date": maybe_corrupt(
                    monday.isoformat(), [None, *malformed_dates]
                ),
                "pre_existing_rider_lift": maybe_corrupt(
                    self.random.choice([0.05, 0.25]), edge_case_lifts
                ),
                "new_rider_pp_lift": maybe_corrupt(0.6, edge_case_lifts),
            }
        )


def generate_edge_case_tables(seed, riders=400):
    """Generate a small warehouse of adversarial data that still satisfies the sources' few guaranteed constraints."""
    generator = _EdgeCaseRowGenerator(seed, riders)
    for rider_id in range(riders):
        generator.add_rider(rider_id)
    for org_id in range(12):
        generator.add_org(org_id)
    for entry_id in range(90):
        generator.add_lift_entry(entry_id)
    for records in generator.tables.values():
        generator.random.shuffle(records)
    return generator.tables
