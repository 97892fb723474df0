"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Labelled pages are used to estimate the probability that each token type is part of the main text. A word scores
that probability, and a tag is penalised in proportion to its complement. A linear scan finds the highest-scoring
contiguous region. Its blocks form the main text, excluding any marked as boilerplate, such as adverts.
"""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegain.llm.batches import make_row_udf
from ridegain.llm.layout import (
    ARTICLE,
    BESIDE,
    FURNITURE_WORD,
    LINK_WORD,
    OUTSIDE,
    PROSE,
    TEXT_ELEMENTS,
    WORD,
    Token,
    lines,
    tokenize_page,
)

TEXT_TAG = "text tag"
TABLE_TAG = "table tag"
BOX_TAG = "box tag"
TABLE_ELEMENTS = frozenset(
    "caption col colgroup table tbody td tfoot th thead tr".split()
)
# Prior probabilities by zone, and their weight as a pseudo-count of observed tokens.
PRIORS = {
    ARTICLE: {
        WORD: 0.99,
        LINK_WORD: 0.9,
        FURNITURE_WORD: 0.001,
        TEXT_TAG: 0.999,
        TABLE_TAG: 0.999,
        BOX_TAG: 0.999,
    },
    PROSE: {
        WORD: 0.95,
        LINK_WORD: 0.05,
        FURNITURE_WORD: 0.001,
        TEXT_TAG: 0.98,
        TABLE_TAG: 0.98,
        BOX_TAG: 0.8,
    },
    BESIDE: {
        WORD: 0.15,
        LINK_WORD: 0.01,
        FURNITURE_WORD: 0.001,
        TEXT_TAG: 0.96,
        TABLE_TAG: 0.3,
        BOX_TAG: 0.3,
    },
    OUTSIDE: {
        WORD: 0.01,
        LINK_WORD: 0.001,
        FURNITURE_WORD: 0.001,
        TEXT_TAG: 0.01,
        TABLE_TAG: 0.01,
        BOX_TAG: 0.01,
    },
}
PRIOR_TOKENS = 20
MAX_TOKEN_KINDS = 10_000
TOKEN_COUNTS_SCHEMA = (
    "array<struct<zone: string, name: string, inside: long, total: long>>"
)


@dataclass(frozen=True)
class TokenWeights:
    """Token scoring model based on main text counts and total counts per (zone, name).

    Attributes:
        tag_cost: Penalty, in main text words, for a tag that never occurs in the main text.
    """

    counts: dict[tuple[str, str], tuple[int, int]] = field(default_factory=dict)
    tag_cost: float = 8.0

    def weight(self, zone: str, name: str) -> float:
        """Return the score of a single word (always positive) or tag (always negative)."""
        is_tag = name.startswith("<")
        kind = _tag_kind(name) if is_tag else name
        inside, total = self.counts.get((zone, name), (0, 0))
        probability = (inside + PRIOR_TOKENS * PRIORS[zone][kind]) / (
            total + PRIOR_TOKENS
        )
        return self.tag_cost * (probability - 1) if is_tag else probability

    def main_text(self, page: str | None) -> str:
        """Return the blocks that overlap the highest-scoring region, one per line."""
        tokens = tokenize_page(page or "")
        weights = {kind: self.weight(*kind) for kind in {token[:2] for token in tokens}}
        start, end = find_max_subarray(
            weights[token[:2]] * (token.words if token.text else 1) for token in tokens
        )
        blocks = {token.block for token in tokens[start:end] if token.words}
        return "\n".join(
            lines([token for token in tokens if token.block in blocks]).values()
        )


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return [start, end) of the first maximum-sum subarray, or an empty range if no score is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = (start, index + 1)
            best_sum = running_sum
    return best_span


def train(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights from pages (`html`) labelled with their main `text`, one block per line.

    Rows with a null in either column are ignored. With no training pages, the weights fall back to the priors.
    Token types outside the `MAX_TOKEN_KINDS` most frequent, such as custom element names, also keep their priors.
    """
    counts = labelled_pages.select(
        F.inline(make_row_udf(_count_tokens, TOKEN_COUNTS_SCHEMA)("html", "text"))
    )
    totals = counts.groupBy("zone", "name").agg(
        F.sum("inside").alias("inside"), F.sum("total").alias("total")
    )
    most_frequent = totals.orderBy(F.desc("total"), "zone", "name").take(
        MAX_TOKEN_KINDS
    )
    return TokenWeights(
        {(zone, name): (inside, total) for zone, name, inside, total in most_frequent}
    )


def pseudo_label_pages(pages: DataFrame, max_pages: int = 5_000) -> DataFrame:
    """Label pages with their declared article's blocks as `text`, for use when manual labels are unavailable.

    Samples the `max_pages` pages with the lowest `page_id` hashes.
    """
    sampled_ids = (
        pages.select("page_id").orderBy(F.xxhash64("page_id")).limit(max_pages)
    )
    sample = pages.join(F.broadcast(sampled_ids), "page_id", "left_semi")
    return sample.select(
        "html", make_row_udf(_extract_declared_article, "string")("html").alias("text")
    )


def extract(pages: DataFrame, weights: TokenWeights = TokenWeights()) -> DataFrame:
    """Add a `text` column with the main text of the full `html`, empty if the page is null or has no main text.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are separated
    by newlines. Ties go to the first region. Runs in a single scan with no shuffle, returns one row per input row
    (duplicates included), and overwrites any existing `text` column.
    """
    return pages.withColumn("text", make_row_udf(weights.main_text, "string")("html"))


def _is_text_tag(name: str) -> bool:
    return name.startswith("<") and name.strip("</>") in TEXT_ELEMENTS


def _tag_kind(name: str) -> str:
    return (
        TEXT_TAG
        if _is_text_tag(name)
        else TABLE_TAG if name.strip("</>") in TABLE_ELEMENTS else BOX_TAG
    )


def _extract_declared_article(page: str | None) -> str | None:
    return (
        "\n".join(
            lines(
                [token for token in tokenize_page(page or "") if token.zone == ARTICLE]
            ).values()
        )
        or None
    )


def _count_tokens(page: str | None, main_text: str | None) -> list[dict]:
    """Count tokens both with and without the page's content markup, to also learn weights for pages that lack it."""
    if page is None or main_text is None:
        return []
    tokens = tokenize_page(page)
    region = _find_labelled_region(tokens, main_text)
    inside, total = Counter(), Counter()
    for index, (token, unmarked_token) in enumerate(
        zip(tokens, tokenize_page(page, trusting=False))
    ):
        count = token.words if token.text else 1
        for zone in {token.zone, unmarked_token.zone}:
            total[zone, token.name] += count
            inside[zone, token.name] += count * (
                index in region and token.name != FURNITURE_WORD
            )
    return [
        {"zone": zone, "name": name, "inside": inside[zone, name], "total": n}
        for (zone, name), n in total.items()
    ]


def _find_labelled_region(tokens: list[Token], main_text: str) -> range:
    """Return the token range that best matches the labelled text, including the tags enclosing its outer blocks."""
    labelled_lines = {" ".join(line.split()) for line in main_text.split("\n")}
    blocks = {block for block, line in lines(tokens).items() if line in labelled_lines}
    match_scores = (
        0 if t.name == FURNITURE_WORD else t.words if t.block in blocks else -t.words
        for t in tokens
    )
    start, end = find_max_subarray(match_scores)

    def is_enclosing_token(token: Token, closing: bool) -> bool:
        if token.words and token.name != FURNITURE_WORD:
            return False
        return token.zone == ARTICLE or (
            _is_text_tag(token.name) and token.name.startswith("</") == closing
        )

    while 0 < start < end and is_enclosing_token(tokens[start - 1], closing=False):
        start -= 1
    while start < end < len(tokens) and is_enclosing_token(tokens[end], closing=True):
        end += 1
    return range(start, end)
