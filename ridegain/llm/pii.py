"""PII detection with built-in Spark functions: regex matching, checksum validation and context-based scoring.

To keep Java's regex engine from recursing or rescanning on long character runs, the patterns use possessive
quantifiers and only match from the start of a run.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegain.llm.spans import build_keyword_pattern, mask_spans, find_matches

THRESHOLD = 0.5
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.2
# Keywords indicating that the following number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "release",
    "build",
    "order",
    "invoice",
    "serial",
    "tracking",
    "isbn",
    "sku",
    "part",
)
# A keyword applies only to the next number or list of numbers, not to the card in 'order 12345 paid with ...'.
NEGATIVE_CONTEXT_PATTERN = (
    rf"{build_keyword_pattern(NEGATIVE_CONTEXT_WORDS)}[^0-9]*+(?:\P{{L}}|and|or)*+\z"
)
# Country codes from the IBAN registry, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class Recogniser:
    """Detection rules for one type of PII.

    Attributes:
        pattern: Regex for candidate spans. Matches are leftmost and non-overlapping.
        hint: Cheap prefilter regex that must match every text that `pattern` matches.
        confirms: Validator for a matched value. Invalid matches are dropped, and their substrings are not retried.
        score: Base confidence of a validated span, before context adjustments.
        context: Nearby keywords that raise the score.
    """

    kind: str
    pattern: str
    hint: str
    confirms: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def luhn_term(char: Column, index: Column) -> Column:
        weighted_digit = (F.ascii(char) - ord("0")) * (index % 2 + 1)
        return F.when(weighted_digit > 9, weighted_digit - 9).otherwise(weighted_digit)

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Check whether an alphanumeric account number has valid ISO 13616 check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_not_null(value: Column) -> Column:
    return value.isNotNull()


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*(?:1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])$"),
    )


def _is_ipv6(value: Column) -> Column:
    n_groups, n_double_colons = (
        F.regexp_count(value, F.lit(pattern)) for pattern in ("[^:]+", ":(?=:)")
    )
    return value.rlike("[0-9]") & F.when(n_double_colons == 0, n_groups == 8).otherwise(
        (n_double_colons == 1) & n_groups.between(3, 7)
    )


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(12, 19) & passes_luhn(
        _extract_digits(value)
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _iban_pattern() -> str:
    """Build the IBAN regex. Known countries match a fixed length; others end at the last group containing a digit."""
    country_patterns = (
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )
    fallback_pattern = r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}){2,7})"
    return rf"(?=[A-Za-z]{{2}}[0-9]{{2}})\b(?:(?i:{'|'.join(country_patterns)})|{fallback_pattern})\b"


def _is_iban(value: Column) -> Column:
    account = F.replace(value, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod_97(account)


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "cell",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

EMAIL = Recogniser(
    "email",
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    hint="@",
    confirms=_is_not_null,
    score=0.9,
    context=("email", "mail", "mailto", "contact", "courriel", "correo"),
)
IP = Recogniser(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    hint=r"\.[0-9]",
    confirms=_is_ip,
    score=0.6,
    context=("ip", "address", "host", "client", "server", "login"),
)
CARD = Recogniser(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    hint="[0-9]",
    confirms=_is_card,
    score=0.65,
    context=(
        "card",
        "credit",
        "debit",
        "visa",
        "mastercard",
        "amex",
        "karte",
        "carte",
        "tarjeta",
    ),
)
PHONE = Recogniser(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    hint=r"\+",
    confirms=_is_phone,
    score=0.75,
    context=PHONE_WORDS,
)
IBAN = Recogniser(
    "iban",
    _iban_pattern(),
    hint="[A-Za-z][0-9]{2}",
    confirms=_is_iban,
    score=0.85,
    context=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
)
SSN = Recogniser(
    "ssn",
    r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
    hint="-[0-9]{2}-",
    confirms=_is_ssn,
    score=0.4,
    context=("ssn", "social security", "taxpayer"),
)
LOCAL_PHONE = Recogniser(
    "local_phone",
    r"(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
    hint="[0-9]{3}[ .-][0-9]{4}",
    confirms=_is_not_null,
    score=0.4,
    context=PHONE_WORDS,
)
IPV6 = Recogniser(
    "ipv6",
    r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?<!:)(?![\w:])",
    hint=":[0-9A-Fa-f]{0,4}:",
    confirms=_is_ipv6,
    score=0.7,
    context=IP.context,
)
# Handles a card number followed by an expiry date, where `CARD` would consume the month as two extra digits.
DATED_CARD = Recogniser(
    "dated_card",
    r"[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){11,18}(?= [01][0-9]/[0-9]{2})",
    hint="/[0-9]{2}",
    confirms=_is_card,
    score=0.85,
    context=CARD.context,
)
RECOGNISERS = (EMAIL, IP, CARD, PHONE, IBAN, SSN, LOCAL_PHONE, IPV6, DATED_CARD)


def find_pii_spans(
    text: Column, recognisers: Sequence[Recogniser] = RECOGNISERS
) -> Column:
    """Return all validated PII spans in the full text as structs of `kind`, `start`, `end` and `score` (0 to 1).

    Spans are sorted by start offset, then by recogniser order. Spans of different kinds may overlap. Null or empty
    text yields an empty array.
    """
    spans = F.sort_array(
        F.concat(
            *(
                _find_validated_spans(text, recogniser, rank)
                for rank, recogniser in enumerate(recognisers)
            )
        )
    )
    return F.transform(spans, lambda span: span.dropFields("rank"))


def find(docs: DataFrame, recognisers: Sequence[Recogniser] = RECOGNISERS) -> DataFrame:
    """Add or replace the `pii` column with all spans that `find_pii_spans` finds in `text`, regardless of score.

    Null or empty text yields an empty array. Duplicate rows are preserved, and empty input gives empty output.
    """
    return docs.withColumn("pii", find_pii_spans(F.col("text"), recognisers))


def redact(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Replace spans in `text` scoring at least `threshold` with their kind, e.g. `<EMAIL>`. Nulls are preserved."""
    text = F.col("text")
    spans = F.filter(
        find_pii_spans(text, recognisers), lambda span: span["score"] >= threshold
    )
    return docs.withColumn(
        "text",
        mask_spans(
            text, spans, lambda span: F.format_string("<%s>", F.upper(span["kind"]))
        ),
    )


def _find_validated_spans(text: Column, recogniser: Recogniser, rank: int) -> Column:
    def score_match(match: Column) -> Column:
        has_context = F.concat_ws(" ", match["before"], match["after"]).rlike(
            build_keyword_pattern(recogniser.context)
        )
        has_negative_context = match["before"].rlike(NEGATIVE_CONTEXT_PATTERN)
        score = (
            recogniser.score
            + CONTEXT_BONUS * has_context.cast("int")
            - CONTEXT_PENALTY * has_negative_context.cast("int")
        )
        return F.struct(
            match["start"].alias("start"),
            F.lit(rank).alias("rank"),
            match["end"].alias("end"),
            F.lit(recogniser.kind).alias("kind"),
            F.round(F.greatest(F.lit(0.0), F.least(score, F.lit(1.0))), 6).alias(
                "score"
            ),
        )

    valid_matches = F.filter(
        find_matches(text, recogniser.pattern),
        lambda match: recogniser.confirms(match["value"]),
    )
    return F.when(
        text.rlike(recogniser.hint), F.transform(valid_matches, score_match)
    ).otherwise(F.array())
