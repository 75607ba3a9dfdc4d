"""Tests for HTML main-text extraction. All pages are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm import support
from tests.llm.support import (
    replace_words,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tonemill.llm import queries
from tonemill.llm.arrays import counts_to_offsets, hash_integers
from tonemill.llm.html_extraction import (
    TemplateConfig,
    extract_main_text,
    count_pages_sharing_ngram,
    suffix_array,
)

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
LONG_TEXT = random_text("long", 300_000)

SEMANTIC_HTML = """<!DOCTYPE html><html><head><title>Tab</title><style>p {}</style><script>a = "</p>" < 1</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
<div id="cookie-notice">We use cookies</div><div class="layout with-sidebar"><main><article>
<header><h1>The  title</h1><p>By somebody</p></header>
<p>Fish &amp; chips&nbsp;&#8364;5 <b>to</b>day<script>x()</script>,
   see <a href="a>b">this</a>.<p>Unclosed <i>tags<br>&lt;p&gt; stays
<div class="ad-slot"><p>Buy now</p></div><!-- <p>comment</p> --><p hidden>Unseen</p>
<ul><li>One<li>Two</ul><form><label>Mail</label><button>Send</button></form>
<section id="comments"><article><p>First!</p></article></section>
</article></main><aside><article>Teaser</article></aside></div><footer>Imprint"""

NON_SEMANTIC_HTML = f"""<div class="a"><p>{random_text("teaser", 15)}</p></div><h1>Title</h1><div class="b">
<div class="c"><p>{random_text("first", 40)}</div><div class="d">Quote</div><div class="c"><p>{random_text("second", 30)}</div>Last
</div><div class="e">{"".join(f"<div><p>{random_text(('comment', n), 25)}</div>" for n in range(5))}</div>"""

# (page_id, url, html, expected main text)
CASES = [
    (
        1,
        "http://a.test/",
        SEMANTIC_HTML,
        "The title\nFish & chips €5 today, see this.\nUnclosed tags\n<p> stays\nOne\nTwo",
    ),
    (
        2,
        "https://b.test/",
        "<ul><li><a>Home</a><li><a>News</a></ul><div>Alone 😀</div>",
        "Alone 😀",
    ),
    (
        8,
        "https://f.test/",
        NON_SEMANTIC_HTML,
        f"Title\n{random_text('first', 40)}\nQuote\n{random_text('second', 30)}\nLast",
    ),
    (3, None, "plain text", "plain text"),
    (4, "no address", "</div><![odd[<p>broken<p", "broken"),
    (5, "https://c.test/", None, ""),
    (6, "https://c.test/", "", ""),
    (None, "https://d.test/", f"<p>{LONG_TEXT}</p>", LONG_TEXT),
    (
        7,
        "https://e.test/",
        f"<p>{random_text('twice', 20)}</p>",
        random_text("twice", 20),
    ),
    (
        7,
        "https://e.test/",
        f"<p>{random_text('twice', 20)}</p>",
        random_text("twice", 20),
    ),
    (7, "https://e.test/", "<p>same id</p>", "same id"),
]


def test_extracts_main_text_from_markup_and_edge_cases(spark):
    pages_df = with_conflicting_columns(
        table(spark, [case[:3] for case in CASES], PAGES_SCHEMA)
    ).selectExpr("*", "0 AS text")
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in CASES]
    assert_same_rows(extract_main_text(pages_df).drop("template_words"), expected)


BODY = random_text("body", 50)
ARTICLE = f"<article><h1>Title</h1><p>{BODY}</p></article>"
SIGN_UP_FORM = "<form><label>Your address</label></form>"

# Pages with content that could be mistaken for boilerplate, mapped to their expected main text.
BOILERPLATE_LOOKALIKES = {
    f'<form id="aspnetForm"><nav>Home</nav>{ARTICLE}<footer>Imprint</footer></form>': f"Title\n{BODY}",
    f"<form><div><p>{BODY}</p></div></form>{SIGN_UP_FORM}": BODY,
    SIGN_UP_FORM: "",
    f'<div class="content-sidebar-wrap">{ARTICLE}<div class="sidebar"><article>Teaser': f"Title\n{BODY}",
    f'<form><div class="sidebar-wrapper">{ARTICLE}{SIGN_UP_FORM}</div></form>': f"Title\n{BODY}",
    f"<header><a>Home</a>{ARTICLE}": f"Title\n{BODY}",
    f'<article class="post comments-open"><p>{BODY}<div class="commentList"><p>First!': BODY,
    f'<article class="ad"><p>{BODY}': BODY,
    f'<p>Short</p><div id="comments"><article><p>{BODY}': "Short",
    f'<article><p>{BODY}<section id="related-work"><h2 id="social-history">Past</h2>More': f"{BODY}\nPast\nMore",
    f'<article><p>{BODY}<section id="cookies"><p>Bake them.': f"{BODY}\nBake them.",
    '<article><p>It closed at <span class="share-price">42 euro</span> today.': "It closed at 42 euro today.",
    f"<main><header><h1>Title</h1></header><p>{BODY}</p></main>": f"Title\n{BODY}",
}


def test_keeps_article_despite_boilerplate_like_wrapper_or_name(spark):
    pages_df = table(
        spark,
        [
            (n, f"https://{n}.test/", html)
            for n, html in enumerate(BOILERPLATE_LOOKALIKES)
        ],
        PAGES_SCHEMA,
    )
    assert [row.text for row in sorted(extract_main_text(pages_df).collect())] == list(
        BOILERPLATE_LOOKALIKES.values()
    )


def test_removes_block_with_boilerplate_like_class_only_when_repeated(spark):
    blocks = [random_text("offer", 10)] * 3 + [random_text("own", 10)]
    render_html = '<article><p>{}</p><div class="{}">{}</div></article>'.format
    pages = [
        (n, f"https://{name}.test/", render_html(random_text(n, 50), name, block))
        for name in ("promo-of-today", "quote")
        for n, block in enumerate(blocks)
    ]
    actual = extract_main_text(table(spark, pages, PAGES_SCHEMA)).collect()
    stripped_pages = {
        (row.url, row.page_id)
        for row in actual
        if row.text == random_text(row.page_id, 50)
    }
    assert stripped_pages == {
        ("https://promo-of-today.test/", page_id) for page_id in range(3)
    }


def make_site_pages(
    host: str, articles: list[list[str]], wrapper_tag: str
) -> list[tuple]:
    """Build (url, html, main text) tuples whose template has no semantic markup and is part fixed, part rotating."""
    menu = "".join(f"<div>{entry}</div>" for entry in random_text(host, 6).split())
    return [
        (
            f"https://{host}/{n}",
            f"{menu}<div>{random_text((host, n % 3), 9)}</div><{wrapper_tag}><p>{'</p><p>'.join(paragraphs)}</p>"
            f"<p>{random_text('share this', 8)}</p></{wrapper_tag}><div>{random_text((host, 'foot'), 25)} page {n}</div>",
            "\n".join(paragraphs),
        )
        for n, paragraphs in enumerate(articles)
    ]


@pytest.mark.parametrize("shard_bytes", [TemplateConfig.shard_bytes, 100_000])
def test_detects_template_from_repetition_for_any_shard_size(spark, shard_bytes):
    articles = [[random_text((n, part), 40) for part in range(3)] for n in range(240)]
    articles += [
        articles[0],
        [replace_words(articles[1][0], 5), *articles[1][1:]],
        ["tiny"],
    ]
    quoting_articles = [
        [random_text(n, 60), random_text("quoted", 20)][: 1 + n % 2] for n in range(30)
    ]
    pages = make_site_pages("big.test", articles, "div") + make_site_pages(
        "small.test", articles[:6], "div"
    )
    pages += make_site_pages("declared.test", quoting_articles, "article")

    pages_df = table(
        spark,
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(pages)],
        PAGES_SCHEMA,
    )
    rows_by_url = {
        row.url: row
        for row in extract_main_text(
            pages_df, TemplateConfig(shard_bytes=shard_bytes)
        ).collect()
    }
    for url, _, text in pages:
        assert (
            rows_by_url[url].text.endswith(text)
            if text == "tiny"
            else rows_by_url[url].text == text
        )
        assert rows_by_url[url].template_words > 35


def test_counts_rare_notice_across_shards_of_large_host(spark):
    articles = [random_text(n, 60) for n in range(300)]
    notices = [
        f"<p>{random_text('notice', 12)}</p>" * (n % 100 == 0) for n in range(300)
    ]
    pages = [
        (n, f"https://big.test/{n}", f"<div><p>{articles[n]}</p>{notices[n]}</div>")
        for n in range(300)
    ]
    result_df = extract_main_text(
        table(spark, pages, PAGES_SCHEMA), TemplateConfig(shard_bytes=10_000)
    )
    assert_same_rows(result_df.select("page_id", "text"), list(enumerate(articles)))


def test_small_shards_do_not_change_results(spark):
    pages = [
        page[:2]
        for page in make_site_pages(
            "declared.test", [[random_text(n, 60)] for n in range(20)], "article"
        )
    ]
    # Duplicate pages count once, so a paragraph shared with only one other page stays below the threshold.
    quoting_html = [
        f"<article><p>{random_text(n, 60)}<p>{random_text('quoted', 15)}"
        for n in range(2)
    ]
    pages += [("https://copies.test/", quoting_html[n > 0]) for n in range(20)]
    # On one page, the container with the most text is not the one the rest of the site uses for its content.
    layout = '<div class="a"><p>{}</div><div class="b"><p>{}</div>'
    pages += [
        (
            "https://slots.test/",
            layout.format(random_text(-n, 20), random_text(n, 80 if n > 1 else 5)),
        )
        for n in range(1, 20)
    ]
    pages += [("https://blank.test/", html) for html in [None, "", "<p>short"] * 4] + [
        (None, NON_SEMANTIC_HTML)
    ] * 2

    pages_df = table(
        spark,
        [(page_id, *page) for page_id, page in enumerate(pages)] * 2,
        PAGES_SCHEMA,
    )
    assert_same_rows(
        extract_main_text(pages_df, TemplateConfig(shard_bytes=1000)),
        extract_main_text(pages_df).collect(),
    )


def brute_force_remove_template(
    pages: list[tuple[str, ...]], config: TemplateConfig
) -> list[str]:
    """Remove the template from one host's pages of plain paragraphs by counting every n-gram on every page."""
    tokens = {
        page: [token for block in page for token in ("<p>", *block.split())]
        for page in pages
    }
    page_counts = Counter(
        ngram
        for page_tokens in tokens.values()
        for ngram in set(support.sliding_windows(page_tokens, 6))
    )
    min_pages = max(2, math.ceil(config.min_share * len(tokens)))

    def strip_template(page: tuple[str, ...]) -> str:
        ngrams = support.sliding_windows(tokens[page], 6)
        content_blocks = []
        start = 0
        token_freqs = [
            max(page_counts[ngram] for ngram in ngrams[max(pos - 5, 0) : pos + 1])
            for pos in range(len(ngrams) + 5)
        ]
        for block in page:
            block_freqs = sorted(token_freqs[start : start + 1 + len(block.split())])
            if block_freqs[len(block_freqs) // 4] < max(
                min_pages, sorted(token_freqs)[len(token_freqs) // 4] + 1
            ):
                content_blocks.append(block)
            start += len(block_freqs)
        return "\n".join(content_blocks)

    return list(map(strip_template, pages))


@pytest.mark.parametrize("shard_bytes", [TemplateConfig.shard_bytes, 60_000])
def test_template_removal_matches_brute_force_near_threshold(spark, shard_bytes):
    rng = random.Random(2)
    config = TemplateConfig(min_share=0.05, shard_bytes=shard_bytes)

    def make_page(page_id: int) -> tuple[str, ...]:
        notices = [
            replace_words(random_text(rng.randrange(55), 12), rng.randrange(60))
            for _ in range(3)
        ]
        return tuple(rng.sample([random_text(("own", page_id), 40), *notices], 4))

    pages = list(map(make_page, range(400)))
    pages += rng.choices(pages[:20], k=100)
    expected = brute_force_remove_template(pages, config)
    assert 0.3 < np.mean([text.count("\n") / 3 for text in expected]) < 0.7

    rows = [
        (page_id, "https://one.test/", "<p>" + "<p>".join(blocks))
        for page_id, blocks in enumerate(pages)
    ]
    result_df = extract_main_text(table(spark, rows, PAGES_SCHEMA), config)
    assert [row.text for row in sorted(result_df.collect())] == expected
    final_plan = support.get_executed_plan(result_df).split("Initial Plan")[0]
    assert (
        final_plan.count("MapInArrow") <= 2
    ), "the pages are parsed and shuffled again for some pass"


def test_suffix_array_alone_removes_shared_boilerplate_from_generated_pages(
    spark, generated
):
    pages_df = queries.read(spark, str(generated / "sf0.1"), "pages")
    articles = dict(extract_main_text(pages_df).select("page_id", "text").collect())
    rows = pages_df.collect()
    footers = {
        row.page_id: re.search("(?s)<footer>.*</footer>", row.html)[0] for row in rows
    }
    footer_counts = Counter(footers.values())
    shared_footer_ids = [
        page_id for page_id, footer in footers.items() if footer_counts[footer] > 1
    ]

    # Without these tags, repetition is the only signal that separates boilerplate from the article.
    tag_pattern = "</?(a|nav|ul|div|article|h1|footer)( [^>]*)?>"
    stripped_df = pages_df.selectExpr(
        "page_id", "url", f"regexp_replace(html, '{tag_pattern}', '<p>') AS html"
    )

    def boilerplate_free_fraction(config: TemplateConfig) -> float:
        texts = dict(
            extract_main_text(stripped_df, config).select("page_id", "text").collect()
        )
        return np.mean(
            [
                set(texts[page_id].split("\n")) <= set(articles[page_id].split("\n"))
                for page_id in shared_footer_ids
            ]
        )

    assert boilerplate_free_fraction(TemplateConfig()) > 0.9
    assert boilerplate_free_fraction(TemplateConfig(min_share=2)) == 0


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


@pytest.mark.parametrize("depth", [1, 2, 5, 8])
def test_suffix_array_and_page_counts_match_brute_force(depth):
    rng = random.Random(depth)
    pages = [rng.choices([1, 2], k=rng.randint(0, 40)) for _ in range(12)]
    tokens = [token for page in pages for token in page]
    prefixes = [
        tokens[start : start + depth]
        for start in suffix_array(np.array(tokens), depth)[0]
    ]
    assert prefixes == sorted(prefixes)

    ngrams_by_page = [support.sliding_windows(page, depth) for page in pages]
    expected = [
        max(
            (
                sum(ngram in other for other in ngrams_by_page)
                for ngram in ngrams[max(pos - depth + 1, 0) : pos + 1]
            ),
            default=1,
        )
        for page, ngrams in zip(pages, ngrams_by_page)
        for pos in range(len(page))
    ]
    assert (
        count_pages_sharing_ngram(
            hash_integers(np.array(tokens)),
            counts_to_offsets(list(map(len, pages))),
            depth,
        ).tolist()
        == expected
    )
