"""All keys and passwords in these tests are fake, and most are randomly generated."""

import random
import re
import string

import pytest

from ridegain.llm import secret_scan
from tests.llm.made_up import collect_column, generate_prose, create_text_df
from tests.support import create_df

FINDING_SCHEMA = "path string, before string, value string, after string, label int"
BASE62 = string.ascii_letters + string.digits
HEX = "0123456789abcdef"


@pytest.fixture(scope="module")
def forest(spark):
    return secret_scan.train(secret_scan.starter_findings(spark))


def test_redacts_held_out_secrets_and_preserves_non_secrets(spark, forest):
    rng = random.Random(0)

    def generate_string(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    cases = []
    for _ in range(50):
        secrets = {
            'token = "{}"': generate_string(HEX, 40),
            "password={}": generate_string(HEX, 18),
            "{}": "AKIA" + generate_string(string.ascii_uppercase + string.digits, 16),
            "use {} now": "ghp_" + generate_string(BASE62, 36),
            "service_secret_access_key={}": generate_string(BASE62, 40),
            "mysql://app:{}@db.invalid/shop": generate_string(BASE62, 14),
            "{}\n": f"-----BEGIN RSA PRIVATE KEY-----\n{generate_string(BASE62, 128)}\n-----END RSA PRIVATE KEY-----",
        }
        non_secrets = [
            f"commit {generate_string(HEX, 40)}",
            f"sha256: {generate_string(HEX, 64)}",
            'api_key = "your_api_key_here"',
        ]
        non_secrets += [
            "password=xxxxxxxxxxxx",
            "token = settings.access_token",
            "AbstractRequestHandlerFactory",
        ]
        non_secrets += [
            "Note: something",
            "THINGSTATIONBERMENT!!",
            generate_string(string.digits, 16),
        ]
        secret_cases = [
            (template.format(value), template.format("<SECRET>"))
            for template, value in secrets.items()
        ]
        wrap_in_prose = (
            f"{generate_prose(rng, 10)} {{}} {generate_prose(rng, 10)}".format
        )
        cases += [
            (wrap_in_prose(text), wrap_in_prose(expected))
            for text, expected in [*secret_cases, *zip(non_secrets, non_secrets)]
        ]
    redacted = collect_column(
        secret_scan.redact(create_text_df(spark, [text for text, _ in cases]), forest),
        "text",
    )
    mismatches = [
        actual for actual, (_, expected) in zip(redacted, cases) if actual != expected
    ]
    assert len(mismatches) <= len(cases) // 100, mismatches


def test_redacts_secrets_in_common_formats(spark, forest):
    templates = [
        "https://a.invalid/?token={}&page=2",
        "https://a.invalid/?page=2&api_key={}",
        "SECRET_KEY_BASE={}",
    ]
    templates += [
        "password    =    {}",
        "password:\t{}",
        "'password' => '{}'",
        "secret=`{}`",
    ]
    templates += ["my password is {} today", "--password {} --host here"]
    cases = [(template, "d0nO7Sis4jLz") for template in templates]
    cases += [
        (f"Authorization: {scheme} {{}}", "q8Ezt9ErDh3MBsWZa7Hq5Wpqj9sL")
        for scheme in ("Bearer", "Basic")
    ]
    non_secrets = ["key=customer_id", "The secret: Patience.", "token_count=1500000"]
    docs_df = create_text_df(
        spark, [template.format(value) for template, value in cases] + non_secrets
    )
    assert (
        collect_column(secret_scan.redact(docs_df, forest), "text")
        == [template.format("<SECRET>") for template, _ in cases] + non_secrets
    )


@pytest.mark.parametrize(
    "form",
    ["OAUTH2_CLIENT_SECRET={}", "AWS_SECRET_ACCESS_KEY = {}", "Note: password = {}"],
)
def test_redacts_value_when_key_name_resembles_candidate(spark, forest, form):
    rng = random.Random(2)
    secrets = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in (BASE62, HEX)
        for length in (20, 32, 40)
    ]
    docs_df = create_text_df(spark, [form.format(secret) for secret in secrets])
    assert collect_column(secret_scan.redact(docs_df, forest), "text") == [
        form.format("<SECRET>")
    ] * len(secrets)


def test_file_path_affects_score(spark, forest):
    line = 'password = "q8Zr2LmX0vTn4Kc7"'
    docs_df = create_df(
        spark,
        "doc_id long, text string, file string",
        [(0, line, "tests/a.py"), (1, line, None)],
    )
    test_path_candidates, null_path_candidates = collect_column(
        secret_scan.find(docs_df, forest, path="file"), "candidates"
    )
    assert test_path_candidates[0]["score"] < 0.5 < null_path_candidates[0]["score"]


def test_trains_on_custom_findings(spark):
    findings = [
        (None, None, "k" * length, None, int(length > 30)) for length in range(10, 50)
    ]
    length_model = secret_scan.train(
        create_df(
            spark, FINDING_SCHEMA, [*findings, *findings, ("", "", None, "", None)]
        ),
        trees=9,
    )
    candidates_per_doc = collect_column(
        secret_scan.find(
            create_text_df(spark, ["a=" + "k" * 12, "a=" + "k" * 48]), length_model
        ),
        "candidates",
    )
    assert [round(candidates[0]["score"]) for candidates in candidates_per_doc] == [
        0,
        1,
    ]
    with pytest.raises(ValueError):
        secret_scan.train(create_df(spark, FINDING_SCHEMA, []))


def test_handles_edge_case_texts(spark, forest):
    long_prefix = generate_prose(random.Random(1), 50_000) + " 😀 secret: "
    texts = [
        None,
        "",
        "=" * 100_000,
        "-----BEGIN PRIVATE KEY----- " * 2_000,
        long_prefix + "f3a9c1d07be24a6f85d1",
    ]
    docs_df = create_text_df(spark, texts).selectExpr(
        "*", "1 AS candidates", "2 AS features"
    )
    assert collect_column(secret_scan.redact(docs_df, forest), "text") == [
        *texts[:-1],
        long_prefix + "<SECRET>",
    ]
    assert collect_column(secret_scan.find(docs_df, forest), "candidates")[:2] == [
        [],
        [],
    ]


def test_plan_has_no_python_udfs_or_shuffles(spark, forest):
    redacted_df = secret_scan.redact(
        spark.range(0).selectExpr("string(id) AS text"), forest
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        redacted_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert redacted_df.collect() == []
