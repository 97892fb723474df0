"""Brute-force reference implementations used to verify the operators."""

import re
from itertools import combinations

from ridegain.llm import jaccard


def shingle_set(text, size):
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force(texts, rule=jaccard.Rule()):
    """Return (doc_id, n_shingles, component_id, n_links) for each text by comparing all pairs."""
    sets = [shingle_set(text, rule.words) for text in texts]
    components, link_counts = list(range(len(sets))), [0] * len(sets)
    for i, j in combinations(range(len(sets)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= rule.percent * len(
            sets[i] | sets[j]
        ):
            link_counts[i] += 1
            link_counts[j] += 1
            low, high = sorted([components[i], components[j]])
            components = (
                components
                if low == high
                else [low if label == high else label for label in components]
            )
    return list(zip(range(len(sets)), map(len, sets), components, link_counts))


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])
