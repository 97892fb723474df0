"""Publish the ride fact and the report as catalog tables for SQL users and dashboards."""

from ridegain.study import Study


def publish_outputs(study: Study) -> None:
    """Point the configured catalog tables at the stored data. Called by every job that writes either table."""
    settings, outputs = study.settings, study.outputs
    for name, table in (
        (settings.fact_table, outputs.ride_fact()),
        (settings.report_table, outputs.report()),
    ):
        if name and table.exists():
            table.publish(name)
