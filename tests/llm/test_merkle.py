import random
import re
from collections import Counter

import pytest

from ridegain.llm import merkle
from tests.llm.made_up import collect_column, generate_prose, create_text_df, words
from tests.support import create_df


def differences(spark, pairs):
    df = create_df(
        spark,
        "doc_id long, old string, new string",
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
    )
    return collect_column(
        df.withColumn(
            "edit",
            merkle.diff_trees(merkle.merkle_tree("old"), merkle.merkle_tree("new")),
        ),
        "edit",
    )


def extract_span_texts(text, spans):
    return [text[span["start"] : span["end"]] for span in spans]


def test_root_hashes_match_iff_texts_match(spark):
    texts = [
        None,
        "",
        "\n",
        "a",
        "a\n",
        "a\n\n",
        "a\r\n",
        "\na",
        "a\nb",
        "b\na",
        "a\n\nb",
        "ab",
        "a\nb",
        "A\nb",
    ]
    roots = collect_column(
        merkle.fingerprint(create_text_df(spark, texts).selectExpr("*", "1 AS tree")),
        "fingerprint",
    )
    assert [[left == right for right in roots] for left in roots] == [
        [(left or "") == (right or "") for right in texts] for left in texts
    ]


def test_diff_locates_edits_in_long_text(spark):
    rng = random.Random(1)
    lines = [f"{' '.join(words(rng, 12))} 😀\n" for _ in range(20_000)]
    edited_lines = ["inserted\n", *lines[:7_000], "rewritten\n", *lines[7_002:-1]]
    old, new = "".join(lines), "".join(edited_lines)
    (edit,) = differences(spark, [(old, new)])
    assert extract_span_texts(old, edit["removed"]) == [
        lines[7_000] + lines[7_001],
        lines[-1],
    ]
    assert extract_span_texts(new, edit["added"]) == ["inserted\n", "rewritten\n"]


def test_insertion_preserves_other_section_digests(spark):
    text = "".join(f"line {i}\n" for i in range(500))
    trees = collect_column(
        merkle.fingerprint(create_text_df(spark, [text, "first\n" + text])), "tree"
    )
    old, new = (
        set(re.findall(b"(?s).{16}", tree["levels"][0]["digests"])) for tree in trees
    )
    assert len(old) > 30 and len(new - old) == 1


def test_diff_narrows_paragraph_edit_to_sentence(spark):
    old = "One. Two? Three!\nFour"
    new = "One. Deux. Three!\nFour"
    (edit,) = differences(spark, [(old, new)])
    assert (
        extract_span_texts(old, edit["removed"]),
        extract_span_texts(new, edit["added"]),
    ) == (["Two? "], ["Deux. "])


def test_similarity_matches_brute_force_leaf_comparison(spark):
    rng = random.Random(2)
    pool = [
        generate_prose(rng, rng.randint(1, 9)) + rng.choice(["\n", "\n", "\n\n"])
        for _ in range(12)
    ]
    pairs = [
        [rng.choices(pool, k=rng.randint(1, 40)) for _ in range(2)] for _ in range(60)
    ]
    for (old, new), edit in zip(
        pairs, differences(spark, [map("".join, pair) for pair in pairs])
    ):
        old_leaves, new_leaves = (
            Counter(leaf for line in text for leaf in merkle.SENTENCE.findall(line))
            for text in (old, new)
        )
        common_length = sum(map(len, (old_leaves & new_leaves).elements()))
        assert edit["likeness"] == pytest.approx(
            2 * common_length / len("".join(old + new))
        )


def test_null_and_empty_texts(spark):
    edits = differences(spark, [(None, ""), (None, "a"), ("a", "b")])
    assert [edit["likeness"] for edit in edits] == [1, 0, 0]
    assert merkle.fingerprint(create_text_df(spark, [])).collect() == []
