"""Streams that keep one current row per rider or program user.

The state is a minimum or maximum, which repeats and the order of arrival cannot change, and which
combines on the map side however busy one key is.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegain.functions.rules import (
    activation_type,
    is_valid_business_ride,
    loaded_since,
)
from ridegain.operators.joins import fits_broadcast
from ridegain.operators.programs import filter_valid_events
from ridegain.sources.scratch import stage
from ridegain.streaming.sinks import StreamJob, build_upsert_job
from ridegain.study import Study

FIRST_ACTIVATIONS_SCHEMA = "rider_id bigint, activated_at timestamp, first_ride_id bigint, activation_type string"
PROGRAM_USER_STATES_SCHEMA = """
    program_user_id bigint, created_at timestamp, last_changed_at timestamp, last_event_id bigint,
    last_event_type string, last_changed_fields string
"""


def first_activations(study: Study) -> StreamJob:
    """Keep each rider's first business ride, and correct it when an earlier one comes late."""
    ride = F.struct(
        F.col("requested_at").alias("activated_at"),
        F.col("ride_id").alias("first_ride_id"),
    )
    earliest = (
        study.warehouse.stream("rides")
        .filter(loaded_since(study.settings.history_cutoff) & is_valid_business_ride())
        .dropna(subset=["rider_id", "requested_at"])
        .groupBy("rider_id")
        .agg(F.min(ride).alias("ride"))
        .select("rider_id", "ride.*")
    )

    def with_activation_type(changed: DataFrame) -> DataFrame:
        riders = study.warehouse.read("riders")
        kind = activation_type("first_ride_finished_at", "activated_at")
        if not fits_broadcast(riders):
            # Once its size is known, a small batch is broadcast to a scan of the riders, which are then not shuffled.
            changed = stage(changed, "changed-riders")
            riders = riders.join(changed, "rider_id", "left_semi")
        return changed.join(riders, "rider_id", "left").withColumn(
            "activation_type", kind
        )

    table = study.outputs.table(
        "first_activations", FIRST_ACTIVATIONS_SCHEMA, keys=["rider_id"]
    )
    return build_upsert_job(earliest, table, with_activation_type)


def program_user_states(study: Study) -> StreamJob:
    """Keep each program user's creation time and latest event."""
    event = F.struct(
        F.col("occurred_at").alias("last_changed_at"),
        *(
            F.col(column).alias(f"last_{column}")
            for column in ("event_id", "event_type", "changed_fields")
        ),
    )
    states = (
        filter_valid_events(
            study.warehouse.stream("program_user_events"), study.settings.event_cutoff
        )
        .dropna(subset="occurred_at")
        .groupBy("program_user_id")
        .agg(F.min("occurred_at").alias("created_at"), F.max(event).alias("event"))
        .select("program_user_id", "created_at", "event.*")
    )
    return build_upsert_job(
        states,
        study.outputs.table(
            "program_user_states", PROGRAM_USER_STATES_SCHEMA, keys=["program_user_id"]
        ),
    )
