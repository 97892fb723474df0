"""Tokenize HTML into a flat sequence of tags and text in a single linear pass that tolerates malformed markup."""

import html
import re
from collections.abc import Iterable, Iterator

OPEN = "open"
CLOSE = "close"
TEXT = "text"
RAW = "raw"

# HTML element categories: raw text (content is not markup), inline (no line break) and void (no end tag).
RAW_ELEMENTS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "template",
)
INLINE_ELEMENTS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>{"|".join(RAW_ELEMENTS)})(?=[\s/>]){_ATTRIBUTES}>?(?P<content>.*?)(?:</(?P=raw)\b[^>]*>?|\Z)
      | (?P<slash>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>?
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{1000,};?")


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield (kind, tag name, data) for each token, skipping comments and declarations.

    The data is the undecoded text for `TEXT`, the attribute string for `OPEN`, and the element content for `RAW`.
    """
    offset = 0
    for match in MARKUP.finditer(page):
        start, end = match.span()
        if start > offset:
            yield TEXT, "", page[offset:start]
        offset = end
        raw_tag, content, slash, name, raw_attrs = match.groups()
        if name:
            yield CLOSE if slash else OPEN, name.lower(), raw_attrs
        elif raw_tag:
            yield RAW, raw_tag.lower(), content
    if offset < len(page):
        yield TEXT, "", page[offset:]


def decode_entities(text: str) -> str:
    """Decode the HTML character references in `text`."""
    return html.unescape(OVERLONG_CHAR_REF.sub("�", text)) if "&" in text else text


def attributes(raw_attrs: str) -> dict[str, str]:
    """Parse a start tag's attributes into decoded values keyed by lowercase name. Duplicates keep the first value."""
    return {
        name.lower(): decode_entities("".join(values))
        for name, *values in reversed(ATTRIBUTE.findall(raw_attrs))
    }


def as_line(texts: Iterable[str]) -> str:
    """Join a block's decoded text fragments into one line, trimming and collapsing whitespace."""
    return " ".join("".join(texts).split())
