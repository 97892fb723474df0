"""Filter wide rows with a semi or anti join against a table of keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegain.sources.scratch import stage

MAX_BROADCAST_KEYS = 2_000_000


def filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter `rows` with a 'left_semi' or 'left_anti' join on all columns of `keys`, which must be numeric.

    The keys are counted first. Up to `MAX_BROADCAST_KEYS` are broadcast to avoid shuffling the texts;
    above that limit, both sides are shuffled.
    """
    keys = stage(keys, "keys")
    return rows.join(
        F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys,
        keys.columns,
        how,
    )
