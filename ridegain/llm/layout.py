"""Tokenize a web page into tags and text runs, each labelled with a layout zone inferred from the markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from ridegain.llm import markup
from ridegain.llm.markup import CLOSE, INLINE_ELEMENTS, OPEN, TEXT, VOID_ELEMENTS

# Zones, innermost first: the declared article, the top-scoring box, its surroundings, and outside declared content.
ZONES = ARTICLE, PROSE, BESIDE, OUTSIDE = "article", "prose", "beside", "outside"
# Additional element roles. FURNITURE marks boilerplate such as menus, ads and footers.
MAIN = "main"
CONTAINER = "container"
FURNITURE = "furniture"
LINK = "link"
CONTENT_ROLES = (ARTICLE, MAIN, CONTAINER)
WORD = "word"
LINK_WORD = "link word"
FURNITURE_WORD = "furniture word"

# Elements that occur within running text. All others are treated as layout boxes.
TEXT_ELEMENTS = INLINE_ELEMENTS.union(
    "blockquote br dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
# Score multipliers for a box that contains a headline, and for one whose markup labels it as content.
HEADLINE_FACTOR, NAME_FACTOR = 4, 1.5
# An article without a headline is a teaser if a content container with one has over this many times its words.
TEASER_FACTOR = 3
# Elements that signal the main content, most reliable first, and elements that may wrap it regardless of class name.
LANDMARKS = ("main", "h1", "h2", "h3")
WRAPPERS = ("div", "section", "form", "article")
# Boilerplate with a heading and at most this many words is treated as the site masthead.
MASTHEAD_WORDS = 20

# Tag names, ARIA roles and class name keywords used to infer an element's role.
ELEMENT_ROLES = {"article": ARTICLE, "main": MAIN} | dict.fromkeys(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split(),
    FURNITURE,
)
ARIA_ROLES = {"article": ARTICLE, "main": MAIN} | dict.fromkeys(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split(),
    FURNITURE,
)
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo recommended related replies reply share sharing sidebar social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
CONTAINER_NAMES = frozenset("article body content entry main post story".split())
# Modifier classes like 'has-sidebar' and 'tag-social' do not indicate the element's own role.
MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
ROLE_HINT_ATTRIBUTE = re.compile(
    r"class|id\s*=|role|itemprop|hidden|style", re.IGNORECASE
)
# Maps a start tag to the open elements it implicitly closes. Any block element also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}


class Token(NamedTuple):
    """A tag (`name` in angle brackets) or a text run with a `words` count. `block` is its line index on the page."""

    zone: str
    name: str
    block: int
    words: int = 0
    text: str = ""


@dataclass(eq=False)
class _Element:
    """An element tree node. `roles` includes inherited roles. `box` is the nearest enclosing layout box, or itself.

    `in_furniture` is set inside boilerplate that cannot be a content wrapper, such as a `nav` or a hidden box.
    """

    name: str
    parent: "_Element | None"
    role: str | None
    attributes: str = ""
    in_content: bool = False
    in_furniture: bool = False
    holds_headline: bool = False
    roles: frozenset = frozenset()
    zone: str = BESIDE

    def __post_init__(self) -> None:
        self.box = self.parent.box if self.name in TEXT_ELEMENTS else self

    def upwards(self) -> Iterator["_Element"]:
        element = self
        while element:
            yield element
            element = element.parent


def tokenize_page(page: str, *, trusting: bool = True) -> list[Token]:
    """Return a page's tokens in document order. For boilerplate, such as a menu, nested tags are omitted.

    If `trusting` is false, zones are assigned as if the page did not declare its main content.
    """
    tracker = _OpenElementTracker()
    for kind, name, data in markup.tokens(page):
        if kind == OPEN:
            tracker.open(name, data)
        elif kind == CLOSE:
            tracker.close(name)
        elif kind == TEXT:
            tracker.text(markup.decode_entities(data))
    return tracker.tokens(trusting)


def lines(tokens: list[Token]) -> dict[int, str]:
    """Map each block index to its non-boilerplate text, omitting empty blocks."""
    blocks: dict[int, list[str]] = {}
    for token in tokens:
        if token.text and token.name != FURNITURE_WORD:
            blocks.setdefault(token.block, []).append(token.text)
    return {
        block: line
        for block, texts in blocks.items()
        if (line := markup.as_line(texts))
    }


class _OpenElementTracker:
    """Tracks the stack of open elements, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        self._elements = [_Element("", None, None)]
        self._stack = self._elements[:]
        self._open_blocks = self._elements[:]
        self._open_names: Counter = Counter()
        self._events: list[tuple[_Element, str, str, int]] = []

    def open(self, name: str, raw_attrs: str) -> None:
        is_block = name not in INLINE_ELEMENTS
        if is_block and name != "br":
            for implied_end in ("p", *IMPLIED_END_TAGS.get(name, ())):
                if self._open_blocks[-1].name == implied_end:
                    self.close(implied_end)
        parent = self._stack[-1]
        # Class names inside code are for syntax highlighting (e.g. 'comment') and do not indicate a role.
        is_code = not is_block and (self._open_names["pre"] or self._open_names["code"])
        role = None if is_code else _infer_role(name, raw_attrs, parent.in_content)
        is_definite = role == FURNITURE and (
            name not in WRAPPERS or _is_hidden(markup.attributes(raw_attrs))
        )
        element = _Element(
            name,
            parent,
            role,
            raw_attrs,
            parent.in_content or role in CONTENT_ROLES,
            parent.in_furniture or is_definite,
        )
        self._elements.append(element)
        self._events.append((element, name, "", 0))
        if name not in VOID_ELEMENTS and not (
            raw_attrs.endswith("/") and (name == "svg" or self._open_names["svg"])
        ):
            self._stack.append(element)
            self._open_names[name] += 1
            if is_block:
                self._open_blocks.append(element)

    def close(self, name: str) -> None:
        """Close an element and its open descendants. An unmatched block-level end tag only adds a line break."""
        element = _Element(name, self._stack[-1], None)
        if not self._open_names[name]:
            self._elements.append(element)
        while self._open_names[name]:
            element = self._stack.pop()
            self._open_names[element.name] -= 1
            if self._open_blocks[-1] is element:
                self._open_blocks.pop()
            if element.name == name:
                break
        self._events.append((element, f"/{name}", "", 0))

    def text(self, text: str) -> None:
        self._events.append((self._stack[-1], "", text, _count_words(text)))

    def tokens(self, trusting: bool) -> list[Token]:
        self._inherit_roles()
        self._unmask_wrappers(LANDMARKS[:1])
        self._unmask_wrappers(LANDMARKS[1:])
        for element in reversed(self._elements[1:]):
            element.holds_headline |= (
                element.name in LANDMARKS[:2] and FURNITURE not in element.roles
            )
            element.parent.holds_headline |= element.holds_headline
        self._assign_zones(trusting)

        tokens, block = [], 0
        for element, tag, text, words in self._events:
            if text:
                name = (
                    FURNITURE_WORD
                    if FURNITURE in element.roles
                    else LINK_WORD if LINK in element.roles else WORD
                )
                tokens.append(Token(element.zone, name, block, words, text))
            elif tag and FURNITURE not in element.parent.roles:
                block += element.name not in INLINE_ELEMENTS
                name = FURNITURE if element.role == FURNITURE else tag
                tokens.append(
                    Token(
                        max(element.zone, element.parent.zone, key=ZONES.index),
                        f"<{name}>",
                        block,
                    )
                )
        return tokens

    def _inherit_roles(self) -> None:
        for element in self._elements[1:]:
            own_role = element.role or (LINK if element.name == "a" else None)
            element.roles = (
                element.parent.roles | {own_role} if own_role else element.parent.roles
            )

    def _plain_runs(self) -> Iterator[tuple[_Element, int]]:
        """Yield (element, word count) for each text run outside boilerplate and links."""
        runs = ((element, words) for element, _, _, words in self._events if words)
        return (
            (element, words)
            for element, words in runs
            if element.roles.isdisjoint((FURNITURE, LINK))
        )

    def _unmask_wrappers(self, tags: tuple[str, ...]) -> None:
        """Clear the boilerplate role from wrappers of the top-priority landmark, such as a 'sidebar-layout' or a form.

        Elements inside the content that share their boilerplate classes are cleared too, e.g. when every paragraph
        is a 'widget'. The wrappers must hold most of the page's words unless the landmark is in declared content
        inside them.
        """
        landmarks = (
            node
            for node in self._elements
            if node.name in tags and not node.in_furniture
        )
        landmark = min(
            landmarks,
            key=lambda node: (tags.index(node.name), FURNITURE in node.roles),
            default=None,
        )
        if not landmark or FURNITURE not in landmark.roles:
            return
        inner_ancestors = takewhile(
            lambda node: node.role != FURNITURE, landmark.upwards()
        )
        is_declared = any(node.role in CONTENT_ROLES for node in inner_ancestors)
        if not is_declared and landmark.name != "h1":
            return
        wrappers = {node for node in landmark.upwards() if node.role == FURNITURE}
        classes = set().union(*map(_boilerplate_classes, wrappers))
        candidates = (
            node
            for node in self._elements
            if node.role == FURNITURE and node.in_content
        )
        wrappers.update(
            node
            for node in candidates
            if not node.in_furniture and classes & _boilerplate_classes(node)
        )

        def relabel_and_count_words(as_boilerplate: bool) -> int:
            for wrapper in wrappers:
                wrapper.role = (
                    FURNITURE
                    if as_boilerplate
                    else ARTICLE if wrapper.name == "article" else None
                )
            self._inherit_roles()
            return sum(words for _, words in self._plain_runs())

        base = relabel_and_count_words(as_boilerplate=True)
        if relabel_and_count_words(as_boilerplate=False) - base <= (
            0 if is_declared else max(base, MASTHEAD_WORDS)
        ):
            relabel_and_count_words(as_boilerplate=True)

    def _assign_zones(self, trusting: bool) -> None:
        """Assign each element a zone. The article with the top-scoring box is the main one; others get `BESIDE`."""
        scores = self._prose_by_box()
        declared = [
            role
            for role in (ARTICLE, MAIN)
            if trusting and any(role in box.roles for box in scores)
        ][:1]
        best = max(
            (box for box in scores if box.roles.issuperset(declared)),
            key=scores.get,
            default=self._elements[0],
        )
        if declared == [ARTICLE] and _is_teaser(best, scores):
            declared, best = [], max(scores, key=scores.get)
        zones = {self._elements[0]: OUTSIDE if declared else BESIDE, best: PROSE}
        zones |= {
            node: BESIDE
            for node in self._elements
            if node.role in declared and node is not best
        }
        if declared == [ARTICLE]:
            zones |= {node: ARTICLE for node in best.upwards() if ARTICLE in node.roles}
        for element in self._elements:
            element.zone = zones.get(element) or element.parent.zone

    def _prose_by_box(self) -> dict[_Element, float]:
        """Score each box by its plain word count plus half that of its child boxes, skipping text-free wrappers."""
        runs = list(self._plain_runs())
        subtree_words = Counter()
        outer = {}
        for element, words in runs:
            subtree_words[element] += words
        for element in reversed(self._elements[1:]):
            subtree_words[element.parent] += subtree_words[element]
        for box in (node for node in self._elements[1:] if node.box is node):
            parent = box.parent.box
            outer[box] = (
                outer.get(parent, parent)
                if subtree_words[parent] == subtree_words[box]
                and not box.holds_headline
                else parent
            )

        scores: Counter = Counter()
        for element, words in runs:
            scores[element.box] += words
            if element.box.parent:
                scores[outer[element.box]] += words / 2
        return {box: score * _score_multiplier(box) for box, score in scores.items()}


def _score_multiplier(box: _Element) -> float:
    return (HEADLINE_FACTOR if box.holds_headline else 1) * (
        NAME_FACTOR if box.role else 1
    )


def _is_teaser(box: _Element, scores: dict[_Element, float]) -> bool:
    """Return whether the best article box is a teaser for another page, next to much longer non-article content."""
    top_box = max(scores, key=scores.get)
    if any(node.role == ARTICLE and node.holds_headline for node in box.upwards()):
        return False
    is_longer = scores[top_box] / _score_multiplier(top_box) > TEASER_FACTOR * scores[
        box
    ] / _score_multiplier(box)
    return is_longer and top_box.role == CONTAINER and top_box.holds_headline


def _name_parts(names: str) -> set[str]:
    return {part.lower() for part in NAME_PART.findall(MODIFIER_CLASS.sub("", names))}


def _boilerplate_classes(element: _Element) -> set[str]:
    classes = markup.attributes(element.attributes).get("class", "").split()
    return {name for name in classes if _name_parts(name) & BOILERPLATE_NAMES}


def _is_hidden(attrs: dict[str, str]) -> bool:
    return (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(HIDDEN_STYLE.search(attrs.get("style", "")))
    )


def _infer_role(name: str, raw_attrs: str, in_content: bool) -> str | None:
    """Infer a role from a start tag. A header inside the content holds the headline, so it is not boilerplate."""
    tag_role = None if name == "header" and in_content else ELEMENT_ROLES.get(name)
    if (
        tag_role in (MAIN, FURNITURE)
        or name in ("html", "body")
        or not ROLE_HINT_ATTRIBUTE.search(raw_attrs)
    ):
        return tag_role
    attrs = markup.attributes(raw_attrs)
    if _is_hidden(attrs):
        return FURNITURE
    # Ignore a heading's id, which is generated from its text.
    hint_attrs = ("class",) if name[1:].isdigit() else ("class", "id", "itemprop")
    names = _name_parts(" ".join(attrs.get(attribute, "") for attribute in hint_attrs))
    is_container = bool(names & CONTAINER_NAMES)
    if names & BOILERPLATE_NAMES or (
        "header" in names and not (in_content or is_container)
    ):
        return FURNITURE
    return (
        ARIA_ROLES.get(attrs.get("role"))
        or tag_role
        or (CONTAINER if is_container and name != "a" else None)
    )


def _count_words(text: str) -> int:
    """Count words, estimating from the character count for languages written without spaces."""
    words = text.split()
    return max(len(words), len("".join(words)) // 12)
