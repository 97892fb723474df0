import random

import pytest

from ridegain.llm import jaccard, keys
from ridegain.llm.components import find_connected_components
from ridegain.llm.jaccard import families, index, join, shingles
from tests.llm.made_up import create_text_df, words
from tests.llm.plain import brute_force
from tests.support import create_df, collect_sorted_tuples, disable_broadcast_joins

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def apply_random_edits(rng, base, num_edits):
    edited = list(base)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def build_near_duplicate_corpus():
    """Build a corpus with a large loose cluster, sliding-window chains, a shared passage, duplicates and edge cases."""
    rng = random.Random(0)
    cluster_base = words(rng, 120)
    passage = words(rng, 60)
    chain_words = words(rng, 500)
    word_lists = [
        apply_random_edits(rng, cluster_base, rng.randint(0, 5)) for _ in range(400)
    ]
    word_lists += [chain_words[start : start + 60] for start in range(0, 440, 7)]
    word_lists += [passage + words(rng, rng.randint(0, 40)) for _ in range(80)]
    for base in (words(rng, rng.randint(5, 150)) for _ in range(40)):
        word_lists += [
            apply_random_edits(rng, base, rng.randint(0, 3)) for _ in range(4)
        ]
    texts = [" ".join(word_list) for word_list in word_lists]
    texts += [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "a " * 99,
    ]
    rng.shuffle(texts)
    return texts


def test_components_and_link_counts_match_brute_force(spark):
    texts = build_near_duplicate_corpus()
    assert collect_sorted_tuples(
        jaccard.link_counts(create_text_df(spark, texts)), *COLUMNS
    ) == brute_force(texts)


def test_small_families_without_broadcast_joins_match_brute_force(spark, monkeypatch):
    texts = build_near_duplicate_corpus()
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(shingles, "HOT_COUNT", 10)
    with disable_broadcast_joins(spark):
        result = jaccard.link_counts(
            create_text_df(spark, texts).repartition(3), group_sets=8
        )
        assert collect_sorted_tuples(result, *COLUMNS) == brute_force(texts)


def test_dense_small_sets_match_brute_force_at_custom_threshold(spark):
    rng = random.Random(1)
    rule = jaccard.Rule(words=1, percent=60)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrstuvwx", rng.randint(1, 12)))
        for _ in range(400)
    ]
    assert collect_sorted_tuples(
        jaccard.link_counts(create_text_df(spark, texts), rule), *COLUMNS
    ) == brute_force(texts, rule)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def build_sequential_text(start, shingle_count):
        return " ".join(map(str, range(start, start + shingle_count + 4)))

    texts = [
        build_sequential_text(0, 40_000),
        build_sequential_text(0, 30_000),
        build_sequential_text(50_000, 40_000),
        build_sequential_text(50_000, 29_999),
    ]
    assert collect_sorted_tuples(
        jaccard.near_duplicates(create_text_df(spark, texts)), *COLUMNS[:3]
    ) == [
        (0, 40_000, 0),
        (1, 30_000, 0),
        (2, 40_000, 2),
        (3, 29_999, 3),
    ]


def test_large_cluster_needs_linear_number_of_comparisons(spark, monkeypatch):
    rng = random.Random(2)
    pair_counts = []
    compare = join._compare
    base = words(rng, 200)
    monkeypatch.setattr(
        join,
        "_compare",
        lambda pairs, *args: pair_counts.append(pairs.count()) or compare(pairs, *args),
    )
    docs = create_text_df(spark, [" ".join([*base, f"end{i}"]) for i in range(2_000)])
    assert set(
        collect_sorted_tuples(
            jaccard.near_duplicates(docs, group_sets=10), "component_id"
        )
    ) == {(0,)}
    assert 150 < sum(pair_counts) < 400


def test_positional_filter_prunes_sets_sharing_only_a_passage(spark):
    rng, rule = random.Random(3), jaccard.Rule()
    passage = words(rng, 84)
    docs = create_text_df(
        spark,
        [
            " ".join([*passage, *(f"{doc_id}-{i}" for i in range(20))])
            for doc_id in range(50)
        ],
    )
    families_df = families.build_families(
        shingles.shingle(docs, rule).sets, rule, group_sets=1
    )
    assert families_df.count() > 20
    assert (
        index.candidate_pairs(
            families_df.selectExpr("*", "family AS label"), rule
        ).count()
        == 0
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = [
        (5, "a b", 1),
        (3, "A b", 2),
        (3, "A b", 2),
        (None, "a b", 3),
        (7, None, 4),
        (8, None, 5),
        (9, "c", 6),
    ]
    docs = create_df(
        spark, "doc_id long, text string, component_id int", [*rows, (9, "d", 6)]
    )
    deduplicated = jaccard.drop_near_duplicates(
        docs.select("text", "doc_id", "component_id")
    )
    assert deduplicated.columns == ["text", "doc_id", "component_id"]
    assert collect_sorted_tuples(deduplicated, "doc_id", "component_id") == [
        (None, 3),
        (3, 2),
        (7, 4),
        (8, 5),
        (9, 6),
    ]


def test_empty_table(spark):
    assert jaccard.near_duplicates(create_text_df(spark, [])).collect() == []


def test_finds_connected_components_of_shuffled_chains(spark):
    nodes = random.Random(4).sample(range(-50, 50), 40)
    chains = nodes[:25], nodes[25:]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    expected = sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
    assert (
        collect_sorted_tuples(
            find_connected_components(create_df(spark, "high long, low long", edges))
        )
        == expected
    )


def test_rule_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        jaccard.Rule(percent=0)
