"""Bootstrap the difference-in-differences estimate without materializing resampled riders.

Riders with identical changes are interchangeable, so resampling with replacement is equivalent to one
multinomial draw over the distinct changes. Sampling has two stages, so no task needs all distinct changes:
first draw each block's sample size, then sample within each block in its own task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegain.causal.differences import OUTCOMES, difference_in_differences
from ridegain.causal.panel import ARMS
from ridegain.functions.algebra import array_sum
from ridegain.functions.rules import MANAGED, ORGANIC
from ridegain.settings import Settings
from ridegain.sources.scratch import stage

BLOCKS = 16
REPLICATES_PER_BATCH = 50


def _resampled_sums(changes_df: DataFrame, num_replicates: int, seed: int) -> DataFrame:
    """Return the sampled rider count and summed changes per arm, block and replicate."""
    blocked_df = changes_df.withColumn(
        "block", F.pmod(F.hash(*OUTCOMES), F.lit(BLOCKS))
    )
    block_sizes = np.zeros((len(ARMS), BLOCKS), dtype=np.int64)
    for arm, block, num_riders in blocked_df.groupBy("arm", "block").count().collect():
        block_sizes[ARMS.index(arm), block] = num_riders

    def resample_block(key: tuple, counts_pdf: pd.DataFrame) -> pd.DataFrame:
        arm, block = ARMS.index(key[0]), int(key[1])
        # All blocks in an arm share a seed so that they draw the same per-block sample sizes.
        num_riders = block_sizes[arm].sum()
        sample_sizes = np.random.default_rng([seed, arm, BLOCKS]).multinomial(
            num_riders, block_sizes[arm] / num_riders, num_replicates
        )
        counts_pdf = counts_pdf.sort_values(list(OUTCOMES))
        probabilities = counts_pdf["count"] / counts_pdf["count"].sum()
        values = counts_pdf[list(OUTCOMES)].to_numpy()
        rng = np.random.default_rng([seed, arm, block])
        batch_sums = [
            rng.multinomial(
                sample_sizes[start : start + REPLICATES_PER_BATCH, block], probabilities
            )
            @ values
            for start in range(0, num_replicates, REPLICATES_PER_BATCH)
        ]
        sums_pdf = pd.DataFrame(np.concatenate(batch_sums), columns=OUTCOMES)
        return sums_pdf.assign(
            arm=key[0],
            replicate=np.arange(num_replicates),
            riders=sample_sizes[:, block],
        )

    schema = ", ".join(
        [
            "arm string",
            *(f"{name} bigint" for name in ("replicate", "riders", *OUTCOMES)),
        ]
    )
    counts_df = blocked_df.groupBy("arm", "block", *OUTCOMES).count()
    return counts_df.groupBy("arm", "block").applyInPandas(resample_block, schema)


def _standard_deviation(values: Column) -> Column:
    """Compute an array's sample standard deviation, summing in element order for exact reproducibility."""
    mean = array_sum(values) / F.size(values)
    sum_of_squares = array_sum(F.transform(values, lambda x: F.pow(x - mean, 2)))
    return F.sqrt(sum_of_squares / (F.size(values) - 1))


def bootstrap_effect(
    changes_df: DataFrame, settings: Settings, num_replicates: int = 500, seed: int = 0
) -> DataFrame:
    """Return each outcome's effect, bootstrap standard error and 95% percentile CI, independent of partitioning."""
    changes_df = stage(changes_df, "rider-changes")

    def weekly_mean(arm: str, outcome: str) -> Column:
        total, num_riders = (
            F.sum(F.when(F.col("arm") == arm, F.col(name)))
            for name in (outcome, "riders")
        )
        return total / num_riders / settings.panel_weeks

    replicate_stats_df = (
        _resampled_sums(changes_df, num_replicates, seed)
        .groupBy("replicate")
        .agg(
            *(
                (weekly_mean(MANAGED, name) - weekly_mean(ORGANIC, name)).alias(name)
                for name in OUTCOMES
            )
        )
        .unpivot([], list(OUTCOMES), "outcome", "replicated")
        .groupBy("outcome")
        .agg(
            F.array_sort(F.collect_list("replicated")).alias("effects"),
            F.percentile("replicated", [0.025, 0.975]).alias("bounds"),
        )
    )
    has_std_error = F.col("std_error").isNotNull()
    return (
        difference_in_differences(changes_df, settings)
        .join(replicate_stats_df, "outcome", "left")
        .select(
            "outcome",
            "effect",
            F.lit(num_replicates).alias("replicates"),
            F.when(has_std_error, _standard_deviation(F.col("effects"))).alias(
                "std_error"
            ),
            F.when(has_std_error, F.col("bounds")[0]).alias("ci_low"),
            F.when(has_std_error, F.col("bounds")[1]).alias("ci_high"),
        )
    )
