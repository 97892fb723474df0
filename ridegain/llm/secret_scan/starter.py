"""Synthetic labelled findings to train on until real ones have been triaged. None of the values are real keys."""

import string
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from ridegain.llm.secret_scan.candidates import (
    DICTIONARY,
    EXAMPLE_WORDS,
    ISSUER_PREFIXES,
    PUBLIC_WORDS,
    SECRET_WORDS,
)

HEX = string.digits + "abcdef"
BASE32 = string.ascii_uppercase + "234567"
BASE62 = string.ascii_letters + string.digits
SYLLABLES = (
    "an",
    "ber",
    "ch",
    "de",
    "en",
    "ga",
    "ing",
    "la",
    "ment",
    "or",
    "ou",
    "que",
    "re",
    "st",
    "th",
    "tion",
)
LIVE_PATHS = (
    "",
    "",
    "",
    "web",
    "src/app/main.py",
    ".env",
    "config/prod.yaml",
    "deploy/settings.toml",
)
TEST_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/client.js",
    "spec/fixtures/users.json",
)


class _RandomStringBuilder:
    """Builds SQL expressions for pseudo-random strings, which depend only on the column `id`."""

    def __init__(self) -> None:
        self._salts = count()

    def number(self, low: int, high: int, *seed_exprs: str) -> str:
        return f"({low} + pmod(hash({', '.join(['id', str(next(self._salts)), *seed_exprs])}), {high - low + 1}))"

    def either(self, *expressions: str) -> str:
        return f"elt({self.number(1, len(expressions))}, {', '.join(expressions)})"

    def run(
        self, parts: Sequence[str], low: int = 1, high: int = 1, sep: str = ""
    ) -> str:
        """Build SQL that samples between `low` and `high` parts with replacement and joins them with `sep`."""
        choices = f"split({_quote_sql_string('~'.join(parts))}, '~')"
        sampler = f"step -> element_at({choices}, {self.number(1, len(parts), 'step')})"
        return f"array_join(transform(sequence(1, {self.number(low, high)}), {sampler}), {_quote_sql_string(sep)})"


def starter_findings(spark: SparkSession, rows_per_case: int = 300) -> DataFrame:
    """Generate findings for `train`, with the same number of rows for each type of secret and false positive."""
    cases = [
        f"WHEN {index} THEN struct({label} AS label, {path} AS path, {before} AS before, {value} AS value, "
        f"{after} AS after)"
        for index, (label, path, before, value, after) in enumerate(
            _build_example_templates(_RandomStringBuilder())
        )
    ]
    ids = spark.range(0, rows_per_case * len(cases), numPartitions=1)
    return ids.selectExpr(
        f"inline(array(CASE id % {len(cases)} {' '.join(cases)} END))"
    )


def _build_example_templates(
    gen: _RandomStringBuilder,
) -> list[tuple[int, str, str, str, str]]:
    """Return (label, path, before, value, after) templates. All fields except the label are SQL expressions."""
    live_path = gen.run(LIVE_PATHS)
    test_path = gen.run(TEST_PATHS)
    any_path = gen.run(LIVE_PATHS + TEST_PATHS)
    prose = _concat_sql("' '", gen.run(SYLLABLES, 4, 8, " "), "' '")
    context = gen.either(
        prose, prose, prose, _concat_sql(prose, gen.run(SECRET_WORDS), prose)
    )
    assign_op = gen.run(("=", " = ", ": ", ' = "', '="', '": "', ": '"))
    qualifier = gen.run(("", "", "api_", "db_", "access_", "client_", "X-Api-"))
    secret_context = _concat_sql(prose, qualifier, gen.run(SECRET_WORDS), assign_op)
    public_context = _concat_sql(
        context,
        gen.run(PUBLIC_WORDS),
        gen.run(("", "", "256", "_key")),
        gen.either(assign_op, "' '"),
    )
    other_context = _concat_sql(context, gen.run(SYLLABLES, 1, 3), assign_op)
    example_context = _concat_sql(
        gen.run(EXAMPLE_WORDS), "' '", qualifier, gen.run(SECRET_WORDS), assign_op
    )

    digest = gen.run(HEX, 12, 64)
    word = gen.run(SYLLABLES, 3, 6)
    token = gen.either(
        digest, digest, gen.run(BASE62, 12, 48), gen.run(BASE62 + "+/", 24, 88)
    )
    human_password = _concat_sql(
        f"initcap({word})", gen.run(string.digits, 2, 4), gen.run(("", "!", "#"))
    )
    password = gen.either(gen.run(BASE62 + "!#$%&*", 8, 20), human_password)
    prefix = gen.run(ISSUER_PREFIXES[:-1])
    aws_key_id = _concat_sql(gen.run(ISSUER_PREFIXES[:2]), gen.run(BASE32, 16, 16))
    api_key = gen.either(_concat_sql(prefix, gen.run(BASE62, 20, 80)), aws_key_id)
    pem_header = _quote_sql_string(f"{ISSUER_PREFIXES[-1]}PRIVATE KEY-----")
    private_key = _concat_sql(
        pem_header, gen.run(BASE62 + "+/", 60, 400), "'-----END PRIVATE KEY-----'"
    )

    snake_case = gen.run(DICTIONARY, 1, 4, "_")
    dotted_name = gen.run(DICTIONARY, 2, 4, ".")
    camel_case = f"replace(initcap({gen.run(DICTIONARY + SYLLABLES, 3, 6, ' ')}), ' ')"
    filler = gen.either(
        f"repeat({gen.run('xX0*')}, {gen.number(8, 36)})",
        gen.run(("12345678", "abcdefgh"), 1, 3),
    )
    placeholder = gen.either(
        snake_case,
        f"upper({snake_case})",
        dotted_name,
        filler,
        _concat_sql("'<'", f"upper({snake_case})", "'>'"),
    )
    uuid = _concat_sql(
        *(f"{gen.run(HEX, size, size)}, '-'" for size in (8, 4, 4, 4)),
        gen.run(HEX, 12, 12),
    )
    slugs = (gen.run(DICTIONARY + SYLLABLES, 4, 8, sep) for sep in "/-_")
    uppercase_word = f"upper({gen.run(SYLLABLES, 6, 12)})"
    sentence_end = _concat_sql(
        gen.either(word, f"initcap({word})"), gen.run(("", ".", "!", "?"))
    )
    identifier = _concat_sql(word, gen.run("_-"), gen.run(DICTIONARY + SYLLABLES))
    return [
        (1, live_path, secret_context, token, context),
        (
            1,
            live_path,
            secret_context,
            _concat_sql(digest, gen.run(("", "", ".", "!!", "###"))),
            context,
        ),
        (1, live_path, secret_context, password, context),
        (1, live_path, _concat_sql(prose, "'Authorization: Bearer '"), token, context),
        (
            1,
            live_path,
            _concat_sql(prose, "'postgres://'", word, "':'"),
            gen.either(token, password),
            "'@db.invalid/main'",
        ),
        (1, any_path, context, api_key, context),
        (
            1,
            any_path,
            gen.either(context, secret_context, public_context, other_context),
            api_key,
            context,
        ),
        (1, any_path, context, private_key, context),
        (0, any_path, secret_context, placeholder, context),
        (0, live_path, secret_context, gen.either(placeholder, camel_case), context),
        (0, live_path, secret_context, gen.either(sentence_end, identifier), context),
        (
            0,
            any_path,
            gen.either(context, secret_context),
            _concat_sql(prefix, gen.either(filler, snake_case)),
            context,
        ),
        (
            0,
            test_path,
            gen.either(secret_context, example_context),
            gen.either(token, password),
            context,
        ),
        (0, any_path, public_context, gen.either(token, uuid), context),
        (
            0,
            any_path,
            other_context,
            gen.either(word, dotted_name, uuid, gen.run(string.digits, 6, 14)),
            context,
        ),
        (
            0,
            any_path,
            context,
            gen.either(token, uuid, gen.run(string.digits, 16, 24)),
            context,
        ),
        (
            0,
            any_path,
            context,
            gen.either(uppercase_word, uppercase_word, camel_case, *slugs),
            context,
        ),
    ]


def _concat_sql(*expressions: str) -> str:
    return f"concat({', '.join(expressions)})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("'", "\\'") + "'"
