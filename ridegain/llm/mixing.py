"""Mix sources by temperature sampling, using built-in Spark functions.

A source's weight is its token share raised to an exponent and normalised: 1 keeps the original proportions, and 0
weights all sources equally. The exponent is bisected until the weights reach a target entropy, or the smallest
source would exceed the epoch limit.

Each source's token budget is then split into epochs. Its documents are hashed into blocks, and every epoch reads
the blocks in a new permutation; the last epoch is truncated at the budget. The block count is about the square root
of the document count, so finding the cutoff sorts only about sqrt(n) rows per source. Planning uses only counts;
the documents are joined once to the resulting plan, which has one row per source.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ridegain.operators.joins import salt_with_input_split, lookup_join
from ridegain.sources.scratch import stage

# Each scan of the sources evaluates every exponent that the next HALVINGS_PER_SCAN bisection steps could reach.
HALVINGS_PER_SCAN, SCANS = 7, 3


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for a data mixture.

    Attributes:
        target_entropy: Minimum entropy of the weights, as a fraction of the entropy of uniform weights. Weights are
            flattened only as much as needed, so 1 flattens them as far as `max_epochs` allows.
        max_epochs: Maximum number of passes over a source. Takes precedence over `target_entropy`.
        budget: Number of tokens to sample, as a multiple of the corpus token count.
        seed: Seed for block assignment and block order.
    """

    target_entropy: float = 0.98
    max_epochs: float = 2.0
    budget: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.target_entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError(
                f"{self} needs an entropy from 0 to 1 and a positive budget of at most max_epochs"
            )


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, as a cheap estimate of the token count. Null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def mix(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return each row of `docs` (doc_id, source) once per epoch in which it is sampled.

    Adds `epoch` (zero-based), `position`, the source's `weight` and the `exponent`. `position` is the approximate
    progress through the source when the row's block is read; sort by it to interleave sources. No source exceeds
    its budget, or falls short of it by a whole document. The result does not depend on the partitioning.

    A null source is treated as a separate source. A source with no tokens has weight 0 and is emitted once. Rows
    with the same doc_id, including null, are sampled together.

    Args:
        tokens: Token count per row. Defaults to the word count of `text`. Null and negative counts are treated as 0.
    """
    source = F.struct(F.col("source").alias("name"))
    key = F.xxhash64(F.lit(config.seed), "doc_id")
    token_count = F.greatest(
        word_count("text") if tokens is None else tokens, F.lit(0)
    ).cast("long")
    sizes = stage(
        docs.select(
            source.alias("source"), key.alias("key"), token_count.alias("tokens")
        ),
        "document-sizes",
    )
    sources = stage(
        sizes.groupBy("source").agg(
            F.sum("tokens").alias("tokens"), F.count("*").alias("docs")
        ),
        "sources",
    )
    budgets = stage(_compute_token_budgets(sources, config), "source-budgets")
    plan = stage(
        budgets.join(_find_epoch_cutoffs(sizes, budgets, config), "source", "left"),
        "mixing-plan",
    )

    keyed_docs = docs.select(
        source.alias("source"), key.alias("key"), F.struct(docs["*"]).alias("row")
    )
    is_before_cutoff = _place(F.col("whole_epochs"), config) < F.col("stop")
    num_epochs = F.col("whole_epochs") + F.when(is_before_cutoff, 1).otherwise(0)
    progress = F.col("epoch") + _place(F.col("epoch"), config)["turn"] / 2.0**64 + 0.5
    new_columns = {"epoch": F.col("epoch"), "position": progress / F.col("epochs")}
    new_columns |= {name: F.col(name) for name in ("weight", "exponent")}
    sampled = (
        lookup_join(
            keyed_docs,
            plan,
            "source",
            "inner",
            spread_by=salt_with_input_split("key"),
            probe=sizes,
        )
        .filter(num_epochs > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), num_epochs - 1)))
    )
    row = F.col("row")
    for name, column in new_columns.items():
        row = row.withField(name, column)
    return sampled.select(row.alias("row")).select("row.*")


def _compute_token_budgets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's weight and its budget, split into whole epochs and remaining tokens (`rest`)."""
    tokens = F.col("tokens")
    solution = _bisect_exponent(sources.filter(tokens > 0), config)
    weight = F.when(
        tokens > 0, F.pow(tokens, solution.exponent) / solution.norm
    ).otherwise(0.0)
    budget = F.round(weight * config.budget * solution.total).cast("long")
    epochs = F.when(tokens > 0, budget / tokens).otherwise(1.0)
    return sources.select(
        "source",
        weight.alias("weight"),
        F.lit(solution.exponent).alias("exponent"),
        epochs.alias("epochs"),
        F.floor(epochs).cast("int").alias("whole_epochs"),
        F.try_mod(budget, tokens).alias("rest"),
        F.ceil(F.sqrt("docs")).alias("blocks"),
    )


def _bisect_exponent(sources: DataFrame, config: MixtureConfig) -> Row:
    """Find the exponent by bisection. Entropy and the maximum epoch count both decrease as the exponent increases."""

    def exceeds_max_epochs(trial: Row) -> bool:
        return config.budget * trial.most_epochs > config.max_epochs

    def can_increase_exponent(trial: Row) -> bool:
        return (
            trial.entropy >= config.target_entropy * trial.full_entropy - 1e-12
            or exceeds_max_epochs(trial)
        )

    low, high = 0.0, 1.0
    for _ in range(SCANS):
        trials = _evaluate_exponents(sources, low, high)
        if not trials:
            return Row(exponent=1.0, norm=1.0, total=0)
        if can_increase_exponent(trials[-1]):
            return trials[-1]
        boundary = max(
            1,
            next(
                index
                for index, trial in enumerate(trials)
                if not can_increase_exponent(trial)
            ),
        )
        lower_trial = trials[boundary - 1]
        upper_trial = trials[boundary]
        low = lower_trial.exponent
        high = upper_trial.exponent
    return upper_trial if exceeds_max_epochs(lower_trial) else lower_trial


def _evaluate_exponents(sources: DataFrame, low: float, high: float) -> list[Row]:
    steps = 1 << HALVINGS_PER_SCAN
    grid = F.transform(
        F.sequence(F.lit(0), F.lit(steps)),
        lambda step: low + (high - low) * step / steps,
    )
    power = F.pow("tokens", "exponent")
    norm = F.sum(F.pow("tokens", "exponent"))
    total = F.sum("tokens")
    trials = sources.withColumn("exponent", F.explode(grid)).groupBy("exponent")
    metrics = trials.agg(
        norm.alias("norm"),
        total.alias("total"),
        (F.log(norm) - F.sum(power * F.log(power)) / norm).alias("entropy"),
        F.log(F.count("*")).alias("full_entropy"),
        (F.max(power / F.col("tokens")) * total / norm).alias("most_epochs"),
    )
    return sorted(metrics.collect())


def _place(epoch: Column, config: MixtureConfig) -> Column:
    """Return a document's sort key within an epoch of its source: its block's hash (`turn`), then its own key."""
    block = F.pmod("key", "blocks")
    return F.struct(
        F.xxhash64(F.lit(config.seed), "source", epoch, block).alias("turn"),
        F.col("key"),
    )


def _find_epoch_cutoffs(
    sizes: DataFrame, budgets: DataFrame, config: MixtureConfig
) -> DataFrame:
    """For each source with a partial last epoch, return the sort key of the first document that exceeds the budget."""
    partial_epochs = budgets.filter(F.col("rest") > 0)
    keyed_sizes = lookup_join(
        sizes, partial_epochs, "source", "inner", spread_by=salt_with_input_split("key")
    ).select(
        "source",
        "tokens",
        "rest",
        F.inline(F.array(_place(F.col("whole_epochs"), config))),
    )
    last_blocks = stage(_find_first_over_budget(keyed_sizes, "turn"), "last-blocks")
    in_last_block = keyed_sizes.drop("rest").join(last_blocks, ["source", "turn"])
    return _find_first_over_budget(in_last_block, "turn", "key").select(
        "source", F.struct("turn", "key").alias("stop")
    )


def _find_first_over_budget(df: DataFrame, *order_cols: str) -> DataFrame:
    """Return each source's first over-budget group by `order_cols`, with `rest` set to the budget left before it."""
    groups = df.groupBy("source", "rest", *order_cols).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("source").orderBy(*order_cols)
    ) - F.col("tokens")
    remaining = groups.withColumn("rest", F.col("rest") - preceding_tokens)
    return remaining.filter(
        (F.col("rest") >= 0) & (F.col("rest") < F.col("tokens"))
    ).drop("tokens")
