"""All addresses and numbers in these tests are synthetic or are examples from the relevant standards."""

import random
import re

from ridegain.llm import pii
from tests.llm.made_up import collect_column, create_text_df
from tests.llm.plain import REFERENCE_DETECTORS, plain_spans


def find_pii_spans(spark, texts):
    return collect_column(
        pii.find(create_text_df(spark, texts).selectExpr("*", "1 AS pii")), "pii"
    )


def test_spans_match_reference_detectors(spark):
    rng = random.Random(0)
    fragments = [
        *"ab._+-@() \n😀é0159",
        "a@b.c",
        "4111 1111 1111 1111",
        "10.0.255.1",
        "256",
        "+1 (487) 555-7209",
        "007.",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(2_000)),
    ]
    actual = [
        [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["kind"] in REFERENCE_DETECTORS
        ]
        for spans in find_pii_spans(spark, texts)
    ]
    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_DETECTORS)


def test_validates_checksums(spark):
    texts = [
        "GB82 WEST 1234 5698 7654 32",
        "GB83 WEST 1234 5698 7654 32",
        "DE89370400440532013000",
        "666-12-3456",
    ]
    texts += ["4111-1111-1111-1111", "4111-1111-1111-1112"]
    kinds = [[span["kind"] for span in spans] for spans in find_pii_spans(spark, texts)]
    assert kinds == [["iban"], [], ["iban"], [], ["card"], []]


def test_context_keywords_adjust_score(spark):
    boosted, neutral, penalized = find_pii_spans(
        spark, ["client 10.1.2.3", "at 10.1.2.3", "version 10.1.2.3"]
    )
    assert (
        boosted[0]["score"]
        > neutral[0]["score"]
        >= pii.THRESHOLD
        > penalized[0]["score"]
    )


def test_context_keyword_applies_to_all_numbers_in_window(spark):
    cases = {
        "SSN: 123-45-6789, 234-56-7890": "SSN: <SSN>, <SSN>",
        "Call 415-555-0132 or 415-555-0199": "Call <LOCAL_PHONE> or <LOCAL_PHONE>",
        "415-555-0132 or 415-555-0199 (mobile)": "<LOCAL_PHONE> or <LOCAL_PHONE> (mobile)",
        f"SSN: 123-45-6789,{' ' * 40}234-56-7890": f"SSN: <SSN>,{' ' * 40}234-56-7890",
    }
    assert collect_column(pii.redact(create_text_df(spark, cases)), "text") == list(
        cases.values()
    )


def test_negative_keyword_suppresses_only_directly_following_numbers(spark):
    cases = {
        "version 1.2.3.4, 1.2.3.5 or 1.2.3.6": "version 1.2.3.4, 1.2.3.5 or 1.2.3.6",
        "version 1.2.3.4 from 10.0.0.1": "version 1.2.3.4 from <IP>",
        "Order 12345 paid with 4111 1111 1111 1111": "Order 12345 paid with <CARD>",
    }
    assert collect_column(pii.redact(create_text_df(spark, cases)), "text") == list(
        cases.values()
    )


def test_redaction(spark):
    cases = {
        None: None,
        "": "",
        "😀 a@b.org, 1.2.3.4": "😀 <EMAIL>, <IP>",
        "x@1.2.3.4 overlaps": "<EMAIL> overlaps",
        "Call (415) 555-0132 today": "Call <LOCAL_PHONE> today",
        "lot 415-555-0132": "lot 415-555-0132",
        "SSN: 123-45-6789.": "SSN: <SSN>.",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "<IBAN>",
        "BE68 5390 0754 7034 2024": "<IBAN> 2024",
        "de89370400440532013000": "<IBAN>",
        "2001:db8::8a2e:370:7334, 2001:db8:0:0:0:0:2:1": "<IPV6>, <IPV6>",
        "at 12:30:45 in a::b::c1, 00:00:5e:00:53:01": "at 12:30:45 in a::b::c1, 00:00:5e:00:53:01",
        "4111 1111 1111 1111 12/27": "<DATED_CARD> 12/27",
    }
    assert collect_column(pii.redact(create_text_df(spark, cases)), "text") == list(
        cases.values()
    )


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 150_000,
        "é a@b.c" * 20_000,
    ]
    spans_per_doc = find_pii_spans(spark, texts)
    assert list(map(len, spans_per_doc)) == [0, 0, 0, 1, 20_000]
    assert spans_per_doc[-1][-1]["end"] == len(texts[-1])


def test_plan_has_no_python_udfs_or_shuffles(spark):
    redacted_df = pii.redact(pii.find(spark.range(0).selectExpr("string(id) AS text")))
    assert not re.search(
        "Python|Arrow|Exchange",
        redacted_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert redacted_df.collect() == []
