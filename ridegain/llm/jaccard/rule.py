"""When two sets link, and the bounds that follow. All are in integers, and work on arrays and columns alike."""

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

Numbers = TypeVar("Numbers", np.ndarray, Column)


@dataclass(frozen=True)
class Rule:
    """Two texts link if their sets of shingles of `words` words have a Jaccard similarity of `percent` or more."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"{self} needs at least one word and a percentage from 1 to 100"
            )

    def links(self, overlap: Numbers, size: Numbers, other_size: Numbers) -> Numbers:
        """Whether sets of two sizes link if they have so many shingles in common."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def suffices(self, overlap: Numbers, size: Numbers) -> Numbers:
        """Whether so many shingles in common can link a set with any other."""
        return self.links(overlap, size, overlap)
