"""Configuration for a launch study: dates, targets and output locations."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple


class ArOrder(NamedTuple):
    """Autoregressive model order for one activation type: `p` error lags and differencing order `d`."""

    activation_type: str
    p: int
    d: int


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs. All dates are UTC, and weeks run from Monday to Sunday.

    Attributes:
        launch: The Monday on which rewards went live.
        run_date: Date of the run. Reports end on the Sunday of the preceding week.
        target_rides: Target number of incremental rides within a year of the launch.
        report_every_week: Whether the report includes weeks with no rides by pre-existing riders.
        ride_cutoff: Earliest load date of rides included in the ride fact table.
        history_cutoff: Earliest load date scanned for first activations.
        event_cutoff: Earliest load date of program user events to include.
        program_types_since: Date from which new profiles were assigned a program type.
        ar_orders: Autoregressive model order for each activation type.
        season_years: First and last ISO year of the seasonal profile.
        panel_weeks: Number of weeks before and after the launch used to cross-check its effect.
        first_placebo: The first Monday used as a placebo launch date.
        vintage_ages: Ages of the count vintages to compare, in weeks before the report's end.
        earlier_run_date: Date of the earlier run whose report is compared with the current one.
        window_first_day: First day of a custom window, which need not span full weeks.
        window_last_day: Last day of the custom window.
        fact_table: Catalog name under which jobs that store the ride fact table publish it.
        report_table: Catalog name under which jobs that store the weekly report publish it.
        output_dir: Directory where jobs persist tables between runs. If unset, a query stores them in a
            new scratch directory that is deleted when the Spark application exits.
    """

    launch: date = date(2025, 8, 4)
    run_date: date = date(2026, 1, 7)
    target_rides: int = 713_894
    report_every_week: bool = False
    ride_cutoff: date = date(2025, 1, 1)
    history_cutoff: date = date(2021, 5, 1)
    event_cutoff: date = date(2017, 1, 1)
    program_types_since: date = date(2021, 8, 12)
    ar_orders: tuple[ArOrder, ...] = (ArOrder("NP", p=4, d=1), ArOrder("PP", p=2, d=0))
    season_years: tuple[int, int] = (2023, 2024)
    panel_weeks: int = 22
    first_placebo: date = date(2023, 1, 2)
    vintage_ages: tuple[int, ...] = (9, 4, 0)
    earlier_run_date: date = date(2025, 12, 10)
    window_first_day: date = date(2025, 8, 25)
    window_last_day: date = date(2025, 9, 1)
    fact_table: str | None = None
    report_table: str | None = None
    output_dir: str | None = None

    def __post_init__(self) -> None:
        if self.launch.weekday() != 0:
            raise ValueError(
                f"the launch must be a Monday, but {self.launch} is a {self.launch:%A}"
            )
        if self.report_start < self.launch:
            raise ValueError(
                f"no whole week lies between the launch and the run date {self.run_date}"
            )
        if self.target_rides <= 0 or self.panel_weeks <= 0:
            raise ValueError("target_rides and panel_weeks must be positive")
        if self.window_last_day < self.window_first_day:
            raise ValueError(
                f"the window cannot end on {self.window_last_day}, before its first day"
            )

    @property
    def report_start(self) -> date:
        """Monday of the last full week before the run date."""
        return self.run_date - timedelta(weeks=1, days=self.run_date.weekday())

    @property
    def report_end(self) -> date:
        """Sunday of the last full week before the run date."""
        return self.report_start + timedelta(days=6)

    @property
    def fact_definition(self) -> str:
        """A string encoding the date parameters that define the ride fact table."""
        cutoffs = (
            self.ride_cutoff,
            self.history_cutoff,
            self.event_cutoff,
            self.program_types_since,
        )
        return f"weeks_of_launch_{self.launch}_cutoffs_{'_'.join(map(str, cutoffs))}"

    @property
    def panel_start(self) -> date:
        """First Monday of the rider panel."""
        return self.launch - timedelta(weeks=self.panel_weeks)


DEFAULTS = Settings()
