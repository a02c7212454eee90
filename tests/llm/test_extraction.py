"""Tests for HTML main text extraction. All sites and pages are synthetic."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import reduce

import pyarrow.parquet as pq
import pytest

from eventlake.llm import extraction
from eventlake.llm.extraction import extract_main_text, infer_wrappers
from eventlake.llm.main_text import extract_article_text
from eventlake.llm.markup import Text, parse, walk
from eventlake.llm.queries import page_texts
from eventlake.llm.wrappers import (
    align,
    article_fingerprint,
    checksum,
    serialize_wrapper,
    expression,
    loads,
    build_wrapper,
)
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)

MENU = '<a href="/">Home</a> <a href="/a">News</a> <a href="/b">About us</a>'

# Page templates with placeholders for a title, paragraphs, a per-page ad and teaser, and comments.
LAYOUTS = {
    "semantic": (
        f"<header><h1>The Site</h1>{MENU}</header><main><article>"
        "<header><h1>{title}</h1></header>{paragraphs}<div class='share-bar'>Share this</div>"
        "</article><section id=comments>{comments}</section></main>"
        "<aside>{teaser}</aside><div class=ad>{advert}</div><footer>Ours</footer>"
    ),
    "named": (
        f"<div class='layout with-sidebar'><div id=topNav>{MENU}</div>"
        "<div class=post><h1>{title}</h1><div class=body>{paragraphs}</div></div>"
        "<div class='comment-list'>{comments}</div>"
        "<div class=sidebar>{teaser}</div></div><div class=cookie-notice>{advert}</div>"
    ),
    "meaningless names": (
        f"<div class=ka>{MENU}</div><div class=kb>We use biscuits on this site.</div><div class=kc>"
        "<div class=kd><h1>{title}</h1>{paragraphs}<p class=ke>Tell your friends.</p></div>"
        "<div class=kf>{comments}</div></div>"
        "<div class=kg>{teaser}</div><div class=kh>{advert}</div>"
    ),
    "nameless": (
        f"<div>{MENU}</div><div>{{advert}}</div><div><h2>{{title}}</h2>{{paragraphs}}</div>"
        "<div>{comments}</div><div>All rights with us.</div>"
    ),
    "comments inside": (
        f"<div>{MENU}</div><div><h1>{{title}}</h1>{{paragraphs}}"
        "<div><h3>Your views</h3>{comments}</div></div><div>{teaser}</div>"
    ),
    "notice among the paragraphs": (
        "<h1>The Site</h1><div><h2>{title}</h2>{paragraphs}<p>Tell your friends.</p></div>"
        "<div>{teaser}</div>"
    ),
    "title apart": (
        "<div class=ka><h1><a href=#>{title}</a></h1><div>{advert}</div></div>"
        "<div class=kb>{paragraphs}</div>"
    ),
    "long plain comments": (
        "<div><h1>{title}</h1>{paragraphs}</div><div>"
        + "<p>{teaser} {advert}</p>" * 3
        + "</div>"
    ),
    "classes that only describe": (
        "<div class=with-sidebar><div class='post tag-social'><h2>{title}</h2>"
        "<div class='entry share-enabled'>{paragraphs}</div></div>"
        "<div class=sidebar>{teaser}</div></div>"
    ),
    "comments as articles": (
        "<main><article><h1>{title}</h1>{paragraphs}</article>"
        "<section><article><p>"
        + "{teaser} {advert} " * 20
        + "</p></article></section></main>"
    ),
    "very deep": (
        "<div>" * 150
        + "<nav>{teaser}</nav><article><h1>{title}</h1>{paragraphs}</article>"
    ),
    "link left open": "<nav><a href=/>Home</nav><article><h1>{title}</h1>{paragraphs}</article>",
    "table in a form": (
        f"<form><table><tr><td>{MENU}<td><h1>{{title}}</h1>{{paragraphs}}<td>{{teaser}}"
        "<tr><td>All rights with us.</table></form>"
    ),
}


def make_site(layout: str, num_pages: int = 8) -> list[tuple[str, str]]:
    """Return ``(html, expected article text)`` pairs for a site with the given layout."""
    pages = []
    for page_idx in range(num_pages):
        title, lines = random_text(5, page_idx), [
            random_text(30, 100 * page_idx + i) for i in range(1 + page_idx % 4)
        ]
        comments = [
            f"<div><div>{random_text(2, i)}</div><p>{random_text(40, page_idx + i)}</p></div>"
            for i in range(page_idx % 5)
        ]
        body = layout.format(
            title=title,
            paragraphs="".join(f"<p>{line}</p>" for line in lines),
            comments="".join(comments),
            teaser=random_text(20, page_idx + 50),
            advert=random_text(12, page_idx + 70),
        )
        pages.append(
            (
                f"<html><head><title>x</title></head><body>{body}",
                " ".join([title, *lines]),
            )
        )
    return pages


def inferred(*pages: str):
    return reduce(
        align, [loads(serialize_wrapper(build_wrapper(parse(page)))) for page in pages]
    )


def extract_site_texts(*pages: str) -> list[str]:
    """Extract the main text of each page, detecting the site's template text in plain Python."""
    wrapper = inferred(*pages)
    trees = [parse(page) for page in pages]
    fingerprints = [article_fingerprint(tree) for tree in trees]
    text_nodes = [
        [node for node in walk(tree) if isinstance(node, Text)] for tree in trees
    ]
    occurrences = {
        (checksum(node), fp)
        for nodes, fp in zip(text_nodes, fingerprints)
        for node in nodes
    }
    counts = Counter(text_hash for text_hash, _ in occurrences)
    template_hashes = {
        text_hash
        for text_hash, count in counts.items()
        if 2 * count >= len(set(fingerprints))
    }
    return [extract_article_text(tree, wrapper, template_hashes) for tree in trees]


def extract_single_page_text(page: str) -> str:
    return extract_site_texts(page)[0]


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).repartition(3)


def test_extracts_article_text_from_sample_pages(spark, sample):
    expected = {}
    for page in pq.read_table(f"{sample}/pages.parquet").to_pylist():
        article = re.search(r"<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected[page["page_id"]] = " ".join(
            html.unescape(re.sub(r"<[^>]*>", " ", article)).split()
        )
    assert (
        dict(page_texts(spark, sample).select("page_id", "text").collect()) == expected
    )


def test_wrapper_infers_data_fields_optionals_and_repeated_groups():
    wrapper = inferred(
        "<h1>Books</h1><h2>Ann</h2><ul><li>One<li>Two</ul>",
        "<h1>Books</h1><h2>Bob</h2><p>New!</p><ul><li>Three<li>Four<li>Five</ul>",
    )
    assert expression(wrapper) == (
        "<page><h1>#CONSTANT</h1><h2>#PCDATA</h2>(<p>#CONSTANT</p>)?"
        "<ul>(<li>#PCDATA</li>)+</ul></page>"
    )


def test_wrapper_size_is_bounded():
    pages = [
        "".join(f"<{tag}>x</{tag}>" for tag in ("p", "h2", "pre", "p")[i % 3 :] * i)
        for i in range(60)
    ]
    assert len(expression(inferred(*pages))) < 200


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_each_layout(layout):
    pages = make_site(LAYOUTS[layout])
    assert extract_site_texts(*[page for page, _ in pages]) == [
        text for _, text in pages
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &#233;&#x1F600; &lt;p&gt; &amp;lt;", "a&b é😀 <p> &lt;"),
        ("<p> in<b>li</b>ne\n\t<i>tags</i><br>end </p><p>next", "inline tags end next"),
        (
            "<script>x='</p>'</script><style>p{}</style><!-- <p>no --><P title='a>b'>yes</P>",
            "yes",
        ),
        (
            "<p>1 < 2 and <a href=x>a link</a> stays in its sentence</div></span>",
            "1 < 2 and a link stays in its sentence",
        ),
        ("<p>cut short <scr", "cut short"),
        ("<nav>only</nav><footer>furniture</footer>", ""),
        ("<p title='a hidden gem' data-id=share>shown", "shown"),
        ("<p>shown<p hidden>not<p STYLE='display: none'>nor this", "shown"),
        ("no markup", "no markup"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_handles_malformed_html_and_edge_cases(page, text):
    assert extract_single_page_text(page) == text


@pytest.mark.parametrize(
    "layout",
    [
        "<article><h1>{0}</h1><h2>Summary</h2><p>{1}</p><h3>See also</h3><p><a href=/>More</a>",
        "<div><h1>{0}</h1><div class=b><p>Summary {1}</div><div class=ad>Buy</div><div class=b>{2}",
        "<article><h1>{0}</h1><p>Summary {1}</p>{3}</article>",
    ],
    ids=["fixed heading", "split by an advert", "sections at the end"],
)
def test_preserves_all_article_content(layout):
    pages, expected = [], []
    for page_idx in range(6):
        title = random_text(5, page_idx)
        lead = random_text(90, page_idx + 10)
        sections = [
            (random_text(3, page_idx + i), random_text(9, 10 * page_idx + i))
            for i in range(2 + page_idx % 2)
        ]
        paragraphs_html = "".join(
            f"<p>{heading} {line}</p>" for heading, line in sections
        )
        sections_html = "".join(
            f"<div><h2>{heading}</h2><p>{line}</p></div>" for heading, line in sections
        )
        pages.append(layout.format(title, lead, paragraphs_html, sections_html))
        section_texts = (
            []
            if "See also" in layout
            else [text for section in sections for text in section]
        )
        expected.append(" ".join([title, "Summary", lead, *section_texts]))
    assert extract_site_texts(*pages) == expected


def make_page_with_boilerplate(seed: int, body: str) -> tuple[str, str]:
    """Return ``(html, expected text)`` for an article with ``body`` followed by boilerplate."""
    article = f"<h1>{random_text(4, seed)}</h1><p>{random_text(30, seed + 1)}</p>{body}"
    boilerplate = [
        f"<div class={css_class}><p>{random_text(25, seed + n)}</p></div>"
        for n, css_class in enumerate(
            ["inline-ad", "related-posts", "user-comments"], start=2
        )
    ]
    page = f"<nav>{random_text(9, seed + 5)}</nav><article>{article}{''.join(boilerplate)}</article>"
    return page, " ".join(re.sub(r"<[^>]*>", " ", article).split())


@pytest.mark.parametrize("count", [3, 70, 1000])
@pytest.mark.parametrize(
    "part",
    [
        "<div class=step><h3>{}</h3><p>{}</p></div>",
        "<div><p>{}</p><p>{}</p></div>",
        "<section id=social-history><h2>{}</h2><p>{}</p></section>",
        "<blockquote>{} <a href=/source>{}</a></blockquote>",
    ],
    ids=["steps", "plain", "named like furniture", "linked quotation"],
)
def test_preserves_repeated_sections_and_removes_boilerplate(part, count):
    def make_body(page_idx: int) -> str:
        seeds = range(10_000 * page_idx, 10_000 * page_idx + count + page_idx % 2)
        return "".join(
            part.format(random_text(2, seed), random_text(12, -seed - 1))
            for seed in seeds
        )

    pages, expected = zip(
        *[make_page_with_boilerplate(100 * i, make_body(i)) for i in range(4)]
    )
    assert extract_site_texts(*pages) == list(expected)
    assert extract_single_page_text(pages[0]) == expected[0]


@pytest.mark.parametrize("depth", [60, 99, 20_000])
def test_preserves_structure_of_deeply_nested_pages(depth):
    def make_page(seed: int) -> tuple[str, str]:
        nested_html = f"{'<div>' * depth}{random_text(9, seed + 7)}{'</div>' * depth}<p>{random_text(9, seed + 8)}"
        inner_html, text = make_page_with_boilerplate(seed, nested_html + "</p>")
        return "<div class=layer>" * depth + inner_html, text

    pages, expected = zip(*map(make_page, (0, 100, 200)))
    assert extract_site_texts(*pages) == list(expected)
    assert expression(inferred(*pages)).count("<div>") == 2 * depth + 3


def test_random_class_names_do_not_change_text_or_inflate_wrapper(monkeypatch):
    def make_body(page_idx: int) -> str:
        seeds = range(10 * page_idx, 10 * page_idx + 1 + page_idx % 3)
        return "".join(
            f"<div class={random_text(1, n)}x><p>{random_text(9, -n - 1)}</p></div>"
            for n in seeds
        )

    pages, expected = zip(
        *[make_page_with_boilerplate(10_000 + 10 * i, make_body(i)) for i in range(300)]
    )
    assert extract_site_texts(*pages) == list(expected)
    assert len(list(walk(inferred(*pages)))) < 300
    monkeypatch.setattr("eventlake.llm.wrappers.MOST_LABELS", 10**9)
    assert extract_site_texts(*pages) == list(expected)


def test_duplicate_pages_preserve_article_text():
    page, text = make_site(LAYOUTS["semantic"])[3]
    assert extract_site_texts(*[page] * 5) == [text] * 5


def make_article_page(seed: int, texts: list[str], extra_html: str = "") -> str:
    title, *lines = texts
    body = "".join(f"<p>{line}</p>" for line in lines)
    return (
        f"<div class=ka>{random_text(6, 900 + seed)}</div>"
        f"<article><h1>{title}</h1>{body}{extra_html}</article><div class=kb>We use biscuits.</div>"
    )


@pytest.mark.parametrize("others", [2, 8, 300])
@pytest.mark.parametrize(
    "element", ["<blockquote>", "<pre>", "<ul><li>", "<table><tr><td>"]
)
def test_preserves_element_unique_to_duplicated_article(element, others):
    notice = "<p class=ke>Tell your friends.</p>"
    articles = [
        [random_text(4, i), random_text(40, 1000 + i)] for i in range(others + 1)
    ]
    pages = [
        make_article_page(i, article, notice) for i, article in enumerate(articles[1:])
    ]
    duplicates = [
        make_article_page(i, articles[0], f"{notice}{element}Only here")
        for i in range(5)
    ]
    texts = extract_site_texts(*pages, *duplicates)
    assert texts[len(pages)] == " ".join([*articles[0], "Only here"])
    assert texts[0] == " ".join(articles[1])


@pytest.mark.parametrize("count", [20, 300])
def test_preserves_quote_shared_by_minority_of_articles(count):
    articles = [[random_text(4, i), random_text(40, 1000 + i)] for i in range(count)]
    quotes = ["<blockquote>Well said</blockquote>" * (i % 5 == 0) for i in range(count)]
    pages = [
        make_article_page(i, article, quotes[i]) for i, article in enumerate(articles)
    ]
    assert extract_site_texts(*pages)[0] == " ".join([*articles[0], "Well said"])


@pytest.mark.parametrize("edited", range(4), ids=["title", "longest", "middle", "last"])
def test_near_duplicates_preserve_shared_paragraphs(edited):
    shared_texts = [
        random_text(4, 1),
        random_text(50, 2),
        random_text(40, 3),
        random_text(40, 4),
    ]
    articles = [
        [
            f"{text} {random_text(1, seed)}" if i == edited else text
            for i, text in enumerate(shared_texts)
        ]
        for seed in range(6)
    ]
    pages = [make_article_page(i, article) for i, article in enumerate(articles)]
    assert extract_site_texts(*pages) == [*map(" ".join, articles)]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_infers_one_wrapper_per_host(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(extraction, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(extraction, "HOSTS_IN_MEMORY", 2)
    records = [
        (f"https://S{i}.example:1/x", *page)
        for i, layout in enumerate(LAYOUTS.values())
        for page in make_site(layout)
    ]
    pages = make_pages_df(
        spark, [(i, url, page) for i, (url, page, _) in enumerate(records)]
    )
    wrappers = infer_wrappers(pages)
    hosts = [f"s{i}.example" for i in range(len(LAYOUTS))]
    assert sorted(row.host for row in wrappers.collect()) == sorted(hosts)
    texts = dict(extract_main_text(pages, wrappers).select("page_id", "text").collect())
    assert texts == {i: text for i, (_, _, text) in enumerate(records)}


def test_handles_nulls_duplicates_long_pages_column_conflicts_and_empty_input(spark):
    lines = [random_text(10, seed) for seed in range(20_000)]
    rows = [
        (1, "//a", None),
        (2, "//a", ""),
        (3, None, "<p>x"),
        *[(None, "nowhere", "<p>y")] * 2,
    ]
    pages = with_conflicting_columns(
        make_pages_df(spark, [*rows, (4, "//a", "<p>" + "<p>".join(lines))])
    )
    result = extract_main_text(pages, infer_wrappers(pages))
    actual = sorted((row.page_id or 0, row.text) for row in result.collect())
    assert actual == [
        (0, "y"),
        (0, "y"),
        (1, ""),
        (2, ""),
        (3, "x"),
        (4, " ".join(lines)),
    ]
    assert_preserves_conflicting_columns(result)
    empty_df = make_pages_df(spark, [])
    assert extract_main_text(empty_df, infer_wrappers(empty_df)).collect() == []
