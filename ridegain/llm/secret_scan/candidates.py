"""Secret candidate detection and feature extraction for the random forest classifier."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridegain.llm.spans import (
    build_keyword_pattern,
    split_into_chunks,
    let,
    find_matches,
)

TOKEN_CHAR = "[A-Za-z0-9+/_-]"
PRIVATE_KEY = r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
URL_PASSWORD = r"(?<=:)[^\s:@/]++(?=@)"
# The value after an assignment or the word 'password', up to a quote, a separator or the next URL query parameter.
ASSIGNED_VALUE = (
    r"""(?:(?<=(?:[=:]|=>)[ \t]{0,8}["'`]?)|(?<=(?i:-password|password is) ["'`]?))(?!//|Bearer )"""
    r"""[^\s"'`,;()=>](?:[^\s"'`,;()&]|&(?!\w++=)){5,}+"""
)
# Identifiers: no digits, or delimited single-case words with at most one short number each, e.g. OAUTH2_CLIENT_SECRET.
NAME_WORDS = ("[A-Z]*+[0-9]{0,3}+[A-Z]*+", "[a-z]*+[0-9]{0,3}+[a-z]*+")
NAME = "|".join(["[A-Za-z_-]++", *(f"{word}(?:[_-]{word})++" for word in NAME_WORDS)])
# A long token that is neither a plain word nor an assignment target, including any dot-separated JWT segments.
LONG_TOKEN = (
    rf"(?<!{TOKEN_CHAR})(?={TOKEN_CHAR}{{16}})(?![A-Z]?[a-z]++(?!{TOKEN_CHAR}))(?!(?:{NAME})[\"']? ?[:=])"
    rf"{TOKEN_CHAR}++(?:\.{TOKEN_CHAR}{{10,}}+)*+={{0,2}}"
)
# The two leading lookarounds reject most positions before any alternative is tried.
CANDIDATE = rf"(?<![A-Za-z0-9])(?=\S{{6}})(?:{PRIVATE_KEY}|{URL_PASSWORD}|{ASSIGNED_VALUE}|{LONG_TOKEN})"

# Prefixes of well-known API keys, JWTs and private keys.
ISSUER_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "sk_live_",
    "rk_live_",
    "sk-",
    "npm_",
    "pypi-",
    "hf_",
    "eyJ",
    "-----BEGIN ",
)
# Context keywords that indicate a credential, a public identifier or an example value.
SECRET_WORDS = (
    "password",
    "passwd",
    "passphrase",
    "pwd",
    "secret",
    "token",
    "key",
    "credential",
    "credentials",
    "auth",
    "authorization",
    "bearer",
    "authorization: basic",
)
PUBLIC_WORDS = (
    "commit",
    "revision",
    "sha",
    "md",
    "hash",
    "digest",
    "checksum",
    "integrity",
    "etag",
    "uuid",
    "guid",
    "id",
    "trace",
    "version",
    "public",
)
EXAMPLE_WORDS = ("example", "sample", "dummy", "fake", "mock", "placeholder")
# Path keywords that indicate example files or configuration files.
EXAMPLE_PATHS = (
    "test",
    "tests",
    "spec",
    "fixtures",
    "example",
    "examples",
    "sample",
    "samples",
    "docs",
    "readme",
)
CONFIG_PATHS = (
    "env",
    "config",
    "settings",
    "secrets",
    "credentials",
    "deploy",
    "prod",
    "ini",
    "yaml",
    "yml",
    "toml",
)
# Words commonly used in placeholders and identifiers.
DICTIONARY = (
    "access",
    "account",
    "admin",
    "api",
    "app",
    "application",
    "auth",
    "builder",
    "cache",
    "change",
    "client",
    "code",
    "config",
    "connection",
    "context",
    "controller",
    "create",
    "data",
    "database",
    "default",
    "dummy",
    "enter",
    "env",
    "environ",
    "error",
    "example",
    "factory",
    "fake",
    "false",
    "field",
    "file",
    "form",
    "from",
    "get",
    "handler",
    "here",
    "hidden",
    "index",
    "input",
    "insert",
    "item",
    "key",
    "list",
    "load",
    "local",
    "login",
    "main",
    "manager",
    "message",
    "model",
    "name",
    "new",
    "none",
    "null",
    "object",
    "optional",
    "param",
    "pass",
    "password",
    "path",
    "placeholder",
    "private",
    "process",
    "provider",
    "public",
    "read",
    "redacted",
    "replace",
    "request",
    "required",
    "response",
    "sample",
    "secret",
    "self",
    "server",
    "service",
    "session",
    "set",
    "settings",
    "source",
    "store",
    "string",
    "test",
    "text",
    "the",
    "this",
    "token",
    "true",
    "type",
    "update",
    "user",
    "value",
    "view",
    "with",
    "your",
)


def find_secret_candidates(text: Column) -> Column:
    """Return the candidate secrets in the full text as `find_matches` structs."""
    return find_matches(text, CANDIDATE)


def features(candidate: Column, path: Column) -> Column:
    """Build a feature array from a candidate (`value`, `before`, `after`) and its path. Nulls are treated as empty."""
    value, before, after = (
        F.coalesce(candidate[name], F.lit("")) for name in ("value", "before", "after")
    )
    path = F.coalesce(path, F.lit(""))
    context = F.concat_ws(" ", before, after)
    length = F.length(value)
    secret_word_pattern = f"(?i)(?:{'|'.join(SECRET_WORDS)})"
    is_url_password = before.rlike(r"://[^\s/]+:\z") & after.startswith("@")

    def normalise_by_length(count: Column) -> Column:
        return count / F.greatest(length, F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return normalise_by_length(
            length - F.length(F.regexp_replace(value, pattern, ""))
        )

    feature_cols = [
        length,
        # Character classes and transitions.
        normalise_by_length(
            F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"))
        ),
        normalise_by_length(_count_predictable_chars(value)),
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[^A-Za-z0-9]"),
        value.rlike(f"^(?:{'|'.join(ISSUER_PREFIXES)})"),
        # Dictionary coverage.
        match_ratio(f"(?i){'|'.join(sorted(DICTIONARY, key=len, reverse=True))}"),
        # Path.
        path.rlike(build_keyword_pattern(EXAMPLE_PATHS)),
        path.rlike(build_keyword_pattern(CONFIG_PATHS)),
        # Context keywords.
        before.rlike(rf"{secret_word_pattern}(?: is|_\w+)?\W{{1,20}}\z")
        | is_url_password,
        context.rlike(secret_word_pattern),
        before.rlike(rf"{build_keyword_pattern(PUBLIC_WORDS)}.{{0,12}}\z"),
        context.rlike(rf"{build_keyword_pattern(EXAMPLE_WORDS)}(?!\.\w)"),
    ]
    return F.array(*(feature.cast("double") for feature in feature_cols))


def _count_predictable_chars(value: Column) -> Column:
    """Count the characters that repeat or increment the previous character, as in 'xxxx' and '1234'."""

    def count_in_chunk(chars: Column) -> Column:
        def is_predictable(char: Column, index: Column) -> Column:
            return (F.ascii(char) - F.ascii(F.get(chars, index - 1))).between(0, 1)

        return F.size(F.filter(chars, is_predictable))

    return F.aggregate(
        split_into_chunks(value, overlap=1),
        F.lit(0),
        lambda acc, chunk: acc + let(F.split(chunk, ""), count_in_chunk),
    )
