import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridegain.llm import extraction
from ridegain.llm.layout import BESIDE, PROSE
from tests.llm.made_up import collect_column, generate_prose, words
from tests.support import create_df

PAGES_SCHEMA = "page_id long, html string, text string"
LAYOUTS = {
    "declared": """<header><h1>{short}</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>
        {first}<aside class="ad">{long}</aside>{rest}<footer>{short}</footer></article>
        <section id="comments"><article><p>{long}</p></article></section></main><footer>{long}</footer>""",
    "named": """<div class="cookie-notice">{long}</div><div id="header">{menu}</div><div class="page has-sidebar">
        <div class="post"><h1>{title}</h1>{first}<div class="adSlot">{short}</div>{rest}</div>
        <div class="sidebar"><p>{long}</p></div><div class="comment-body"><p>{long}</div></div>""",
    "wrapped": """<form><div class="sidebar-layout"><ul class="menu">{menu}</ul>
        <article><h1>{title}</h1>{first}{rest}<form><p>{short}</p></form></article></div></form>""",
    "bare": """<table><tr><td><ul>{menu}</ul></td><td><div>{short}</div><div><h1>{title}</h1>{first}{rest}</div>
        </td></tr></table><div>{short}</div><ul>{menu}</ul>""",
    "nameless": """<div class="x1">{reply}</div><div>{menu}</div><div><div><h1>{title}</h1>{first}{rest}</div>
        <div><div><b>{short}</b><p>{reply}</p></div><div><b>{short}</b><p>{reply}</p></div></div></div>{reply}""",
    "teasers": """<article><h2>{short}</h2><p>{reply}</p></article><article><h1>{title}</h1><div>{first}{rest}</div>
        <section><article><p>{reply}</p></article></section></article><article><p>{reply}</p></article>""",
    "misnamed article": """<nav>{menu}</nav><article class="post comments-open"><h1>{title}</h1>{first}{rest}
        <div class="comments">{long}</div></article><footer>{long}</footer>""",
    "misnamed wrapper": """<ul>{menu}</ul><div class="content-sidebar-wrap"><div><h1>{title}</h1>{first}{rest}</div>
        <div class="sidebar">{long}</div></div>""",
    "wrapper within main": """<main><div class="layout-sidebar"><article><h1>{title}</h1>{first}{rest}</article>
        <aside>{long}</aside></div></main>""",
    "one form": """<form><ul>{menu}</ul><div><h1>{title}</h1>{first}{rest}</div></form>""",
    "lesser headline": """<div class="widget"><div class="post"><h3>{title}</h3>{first}{rest}</div></div>
        <div class="widget"><h3>{short}</h3>{long}</div>""",
    "widgets": """<main><div class="x-widget"><h1>{title}</h1></div><div class="x-widget">{first}{rest}</div>
        <div class="x-widget" hidden>{long}</div></main><div class="x-widget">{long}</div>""",
    "nested boxes": """<main><h1>{title}</h1><div><div>{first}</div></div><div><div>{rest}</div></div></main>""",
    "only a teaser declared": """<div class="content"><h1>{title}</h1>{first}{rest}</div>
        <div><article><p>{short}</p></article></div>""",
    "headlines in furniture": """<article><h1>{title}</h1>{first}{rest}</article>
        <div class="related-posts"><article><h1>{short}</h1><p>{long} {long}</p></article></div>""",
    "site name as headline": """<div id="header"><h1>{short}</h1></div><div><h2>{title}</h2>{first}{rest}</div>
        <div id="footer">{long}</div>""",
}
HTML_FRAGMENTS = [
    *[" {} "] * 8,
    *(
        f"<{slash}{name}>"
        for name in "a article div form h1 h2 li main nav p pre td".split()
        for slash in ("", "/")
    ),
    *(f"<div class={name}>" for name in ("content", "sidebar", "x-widget")),
]


def generate_pages(layout, count, seed):
    rng = random.Random(seed)
    for page_id in range(count):
        title, body = generate_prose(rng, 5), [
            generate_prose(rng, rng.randint(15, 60)) for _ in range(rng.randint(2, 6))
        ]
        menu = "".join(
            f'<li><a href="/{word}">{word}</a></li>' for word in words(rng, 6)
        )
        first, *rest = (f"<p>{paragraph}</p>" for paragraph in body)
        parts = {
            "short": generate_prose(rng, 5),
            "long": generate_prose(rng, 200),
            "menu": menu,
            "first": first,
            "rest": "".join(rest),
        }
        yield page_id, LAYOUTS[layout].format(
            title=title, reply=generate_prose(rng, 30), **parts
        ), "\n".join([title, *body])


@pytest.fixture(scope="module")
def weights(spark):
    return extraction.train(
        extraction.pseudo_label_pages(
            create_df(spark, PAGES_SCHEMA, list(generate_pages("declared", 50, seed=0)))
        )
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, end = extraction.find_max_subarray(scores)
    assert sum(scores[start:end]) == max(
        sum(scores[low:high]) for low in range(13) for high in range(13)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_held_out_pages(weights, layout):
    for _, html, text in generate_pages(layout, 30, seed=1):
        assert weights.main_text(html) == text


def test_table_does_not_truncate_article_without_semantic_tags(weights):
    rng = random.Random(3)
    before = generate_prose(rng, 60)
    after = generate_prose(rng, 20)
    page = f"<div><p>{before}</p><table>{'<tr><td>a</td><td>b</td></tr>' * 20}</table><p>{after}</p></div>"
    assert weights.main_text(page) == "\n".join([before, *"ab" * 20, after])


def test_words_score_positive_and_tags_negative(weights):
    assert all(
        (weights.weight(zone, token) < 0) == token.startswith("<")
        for zone, token in weights.counts
    )
    assert weights.weight(BESIDE, "<furniture>") < weights.weight(PROSE, "<p>")


def test_training_on_labelled_pages_changes_extracted_region(spark):
    rng = random.Random(2)
    poems = [[generate_prose(rng, 3) for _ in range(30)] for _ in range(21)]
    *labelled, (_, html, text) = [
        (0, "".join(map("<div>{}</div>".format, poem)), "\n".join(poem))
        for poem in poems
    ]
    assert extraction.TokenWeights().main_text(html) != text
    assert (
        extraction.train(
            create_df(spark, PAGES_SCHEMA, [*labelled, (1, None, "x"), (2, "x", None)])
        ).main_text(html)
        == text
    )


def test_extracts_text_from_edge_case_pages(spark, weights):
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav><script>a = '<p>b</p>'": "",
        "<div id=header><h1>a site</h1></div><main><div class=comments><h2>a</h2><p>b</div></main>": "",
        "<article><pre>x = 1 <span class='token comment'># one</span></pre>": "x = 1 # one",
        "plain 1 < 2 text": "plain 1 < 2 text",
        "<article><P title='a>b'>a&amp;b &#233;&lt;p&gt;\n <b>c</b>d<br>e<!-- <p>f --><p hidden>g<p>h": (
            "a&b é<p> cd\ne\nh"
        ),
        "<p>&#" + "9" * 5_000 + ";": "�",
        "<div>" * 50_000 + "deep" + "</span>" * 50_000: "deep",
        "<article>" + "<p>a b</p>" * 50_000: "\n".join(["a b"] * 50_000),
    }
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, html, "clash") for page_id, html in enumerate(cases)],
    )
    assert collect_column(
        extraction.extract(pages.union(pages), weights), "text", "page_id"
    )[::2] == list(cases.values())


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_malformed_html_yields_subsequence_of_input_words(fragments):
    page = "".join(fragment.format(i) for i, fragment in enumerate(fragments))
    positions = list(map(int, extraction.TokenWeights().main_text(page).split()))
    assert positions == sorted(set(positions)) and all(
        fragments[i] == " {} " for i in positions
    )


def test_empty_table(spark):
    empty_df = create_df(spark, PAGES_SCHEMA, [])
    assert (
        extraction.extract(
            empty_df, extraction.train(extraction.pseudo_label_pages(empty_df))
        ).collect()
        == []
    )
