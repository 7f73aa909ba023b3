"""Test main text extraction with per-host voting on content paths. All pages are synthetic."""

import random
import time
from collections import Counter

import pytest

from tests.llm.corpus import (
    PAGES_SCHEMA,
    TextGenerator,
    collect_sorted_by_id,
    table,
    add_conflicting_columns,
)
from wardlink.llm.extraction import extract_main_text, select_content_paths_by_host
from wardlink.llm.markup import parse_page

FULL_PAGE = """<!DOCTYPE html><html><head><title>Tab title</title><style>p > a {}</style></head>
<body class="has-sidebar"><div class="page sidebar-left">
<header><h1>Site name</h1></header><nav><a href="/">Home</a></nav>
<div id="cookie-notice">We use cookies.</div>
<main><article class="post post-17 tag-news">
  <header><h1>Fish &amp; chips</h1></header>
  <p title="a > b"><b>Un</b>closed
     paragraph<br>with a <a href="/x">link</a>.<span class="ad">Buy now</span>
  <script>document.write("</p>hidden")</script><!-- <p>hidden</p> -->
  <div class="advert">Buy more</div><p hidden>Unseen</p>
  <p>Caf&eacute; &#8364;5 &lt;b&gt; 1 < 2<ul><li>One<li>Two</ul>
  <ul><li><a href="/1">More</a><li><a href="/2">Other</a><li><a href="/3">Stories</a></ul>
  <form><label>Mail</label><input><p>Sign up</p></form>
  <section id="comments"><article><p>A reader disagrees at some length with all of this.</p></article></section>
</article></main>
<aside>Popular</aside><footer>&copy; Nobody</footer></div>"""
FULL_TEXT = "Fish & chips Unclosed paragraph with a link. Café €5 <b> 1 < 2 One Two"


def render_template_page(page_id, article, comments):
    return f'<div id="entry-{page_id}"><div class="c1"><p>{article}</p></div><div class="c2"><p>{comments}</p></div></div>'


def test_host_consensus_overrides_page_level_content_path(
    spark, no_broadcast, small_slices
):
    text_gen = TextGenerator(1)
    articles = [text_gen.text(100) for _ in range(20)] + [text_gen.text(10)]
    pages = [
        render_template_page(
            page_id, article, text_gen.text(110 - len(article.split()))
        )
        for page_id, article in enumerate(articles)
    ]
    rows = [
        (page_id, f"https://News.example.org:8080/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    rows += [
        (
            30 + n,
            "http://news.example.org/v",
            f"<section><p>Video {n}</p></section><p>x</p>",
        )
        for n in range(8)
    ]
    rows += [
        (40, "http://news.example.org/x", "<p>A page of its own</p>"),
        (41, "http://lone.example.org", pages[-1]),
    ]
    actual = collect_sorted_by_id(
        extract_main_text(table(spark, rows, PAGES_SCHEMA)), "page_id"
    )

    assert [row.text for row in actual[:-1]] == [
        *articles,
        *(f"Video {n}" for n in range(8)),
        "A page of its own",
    ]
    assert actual[-1].text != articles[-1]
    paths_by_host = dict(
        select_content_paths_by_host(table(spark, rows, PAGES_SCHEMA)).collect()
    )
    assert paths_by_host == {
        "news.example.org": ["body > div#entry* > div.c1", "body > section"]
    }


def test_removes_boilerplate_and_preserves_edge_case_rows(spark):
    long_text = "word " * 300_000
    rows = [
        (None, None, FULL_PAGE),
        (1, "x", None),
        (2, "", ""),
        *[(3, "::", "plain")] * 2,
        (4, None, long_text),
    ]
    rows += [
        (5, None, "<form><div><h1>In a form</h1><p>Whole page</div></form>"),
        (6, None, "<nav>Only a menu</nav>"),
    ]
    actual = collect_sorted_by_id(
        extract_main_text(
            add_conflicting_columns(
                table(spark, rows, PAGES_SCHEMA), "text", "host", "paths"
            )
        ),
        "page_id",
    )
    expected = [
        FULL_TEXT,
        "",
        "",
        "plain",
        "plain",
        long_text.strip(),
        "In a form Whole page",
        "",
    ]
    assert [row.text for row in actual] == expected


def test_templates_on_same_host_use_their_own_content_paths(spark):
    article = TextGenerator(2).text(80)
    templates = {
        f"<div><p>{article}</p></div><div>Scrap</div>": article,
        f"<div><div>Scrap</div><div class=a><h1>Title</h1><div class=b>{article}</div></div></div>": f"Title {article}",
        f"<p>{article}</p><div>Quote</div>": f"{article} Quote",
        f"<table><tr><td>Scrap<td>Lead<section>{article}</section><table><tr><td>1<td>2</table>": f"Lead {article} 1 2",
    }
    rows = [
        (page_id, "http://example.org", page)
        for page_id, page in enumerate(list(templates) * 3)
    ]
    actual = collect_sorted_by_id(
        extract_main_text(table(spark, rows, PAGES_SCHEMA)), "page_id"
    )
    assert [row.text for row in actual] == list(templates.values()) * 3


def test_detects_camel_case_boilerplate_names_and_keeps_layout_wrappers(spark):
    article = TextGenerator(3).text(80)
    post = f"<div class=post><h1>Title</h1><p>{article}</p></div>"
    pages = [
        f'<div class="page sidebar-left">{post}<div class=sidebar><h1>About</h1>Us</div></div>',
        f"<div id=content-sidebar-wrap><div class=widget>{post}</div></div>",
        f"<article><h1>Title</h1><div class=cookieBanner>Accept</div>{article}<p ID=ShareThis>Tell all</article>",
        f"{post}<div class=comments><h1>Replies</h1>{article} {article}</div>",
    ]
    result_df = extract_main_text(
        table(
            spark,
            [(page_id, None, page) for page_id, page in enumerate(pages)],
            PAGES_SCHEMA,
        )
    )
    assert [row.text for row in collect_sorted_by_id(result_df, "page_id")] == [
        f"Title {article}"
    ] * len(pages)


def generate_layout_cases(seed):
    """Return (HTML, expected text) pairs with misleading class names, anchors, headings and containers."""
    text_gen = TextGenerator(seed)
    lead = text_gen.text(15)
    para1 = text_gen.text(120)
    para2 = text_gen.text(60)
    comments = text_gen.text(2_000)
    body = f"<p>{para1}</p><p>{para2}</p>"
    full_text = f"Title {para1} {para2}"
    expected_by_html = {
        f'<div class="site header-fixed"><div class=post><h1>Title</h1>{body}</div></div>': full_text,
        f'<p>Skip</p><div class="site header-fixed"><article><h1>Title</h1>{body}</article></div>': full_text,
        f'<div class="site header-fixed">{body}</div>': f"{para1} {para2}",
        f'<article class="post comments-open"><h2>Title</h2>{body}</article>': full_text,
        f'<article><h1>Title</h1><p>{para1}</p><section id="related-work"><p>{para2}</p></section></article>': full_text,
        f'<article><h1>Title</h1><p>{para1}</p><h2 id="binary-search">{lead}</h2></article>': f"Title {para1} {lead}",
        f"<div id=x><h1>Title</h1><div class=lead>{lead}</div><div class=body>{body}</div></div>": (
            f"Title {lead} {para1} {para2}"
        ),
        f"<h2><a href=/>Title</a></h2><div class=lead><p>{lead}</div><div><div class=body>{para1}</div></div>": (
            f"Title {lead} {para1}"
        ),
        f"<h1>Title</h1><div>{para1}</div><div>Short.</div><div>{para2}</div>": f"Title {para1} Short. {para2}",
        f"<div id=x><div><p>{para1}</div><div><p>Short.</div></div>": f"{para1} Short.",
        f'<article><h1>Title</h1>{body}<section id="comments"><h1>Replies</h1><p>{comments}</section></article>': full_text,
        f"<article><h1>Title</h1>{body}<section id=comments-area><article><p>{comments}</article></section>": full_text,
        f"<article><h1>Title</h1>{body}<form><h1>Write to us</h1><p>{para2}</p></form></article>": full_text,
        f"<div class=top><h1>Site</h1></div><div class=post><h2>Title</h2>{body}</div>": full_text,
        f"<div class=ad>{lead}</div><div class=ad-leader>{para2}</div><article></article>": "",
    }
    page_template = f"<header><h1>Site</h1></header><nav><a href=/>Home</a></nav>{{}}<footer>{lead}</footer>"
    return [
        (page_template.format(html), text) for html, text in expected_by_html.items()
    ]


@pytest.mark.parametrize("per_host", [1, 10])
def test_extracts_exact_article_text_for_each_layout(spark, per_host):
    cases = [
        (f"//s{host_id}.example", *case)
        for seed in range(per_host)
        for host_id, case in enumerate(generate_layout_cases(seed))
    ]
    pages_df = table(
        spark,
        [(page_id, url, page) for page_id, (url, page, _) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    assert [
        row.text for row in collect_sorted_by_id(extract_main_text(pages_df), "page_id")
    ] == [text for *_, text in cases]


def test_host_voting_matches_reference_implementation(spark):
    rng = random.Random(5)
    text_gen = TextGenerator(5)
    pages = []
    for _ in range(150):
        blocks = {
            name: f"{text_gen.text(1):x<20}" * size
            for name, size in zip(rng.sample("abcdefg", 3), (1, 9, 2))
        }
        pages.append(
            (
                f"h{rng.randrange(25)}.example",
                blocks,
                max(blocks, key=lambda name: len(blocks[name])),
            )
        )
    expected = []
    for host, blocks, longest_block in pages:
        votes = Counter(vote for other_host, _, vote in pages if other_host == host)
        ranked_blocks = sorted(
            (-count, name)
            for name, count in votes.items()
            if count >= max(2, votes.total() / 5)
        )
        expected.append(
            blocks[
                next(
                    (name for _, name in ranked_blocks if name in blocks), longest_block
                )
            ]
        )
    rows = [
        (
            page_id,
            f"http://{host}/",
            "".join(
                f"<div class={name}><p>{text}</div>" for name, text in blocks.items()
            ),
        )
        for page_id, (host, blocks, _) in enumerate(pages)
    ]
    assert [
        row.text
        for row in collect_sorted_by_id(
            extract_main_text(table(spark, rows, PAGES_SCHEMA)), "page_id"
        )
    ] == expected


def test_handles_empty_input(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "piece",
    ["<div>", "</p>", "<!--", "<a b='", '<a b="x" ', "<script ", "<script>", "<", "&"],
)
def test_parses_malformed_markup_in_linear_time(piece):
    start = time.process_time()
    parse_page(piece * 100_000)
    assert time.process_time() - start < 10
