"""Tests for template removal on synthetic sites."""

import re
from collections import Counter
from html import unescape
from random import Random

import pytest

from claimspan.llm.page_outline import Outline
from claimspan.llm.queries import extract_articles
from claimspan.llm.site_templates import (
    TemplateThresholds,
    extract_main_text,
    find_templates,
)
from claimspan.llm.tables import PAGES
from tests.llm.support import (
    generate_text,
    make_partitioned_df,
    with_conflicting_columns,
)
from tests.support import rows, get_sample_data_dir

ARTICLE_TEXT = generate_text(0, 60)


def make_non_semantic_page(article: str, slogan: str = "All the news") -> str:
    """Build a page with no semantic markup to distinguish the template from the content."""
    return (
        f"<html><body><div><div>{slogan}</div><div><p>{article}</p><p>Tell a friend</div>"
        "<table><tr><td>Imprint<td><b>Terms</b> of use</table></div></body></html>"
    )


def texts(spark, pages: list[tuple], **options) -> list[tuple]:
    pages_df = with_conflicting_columns(make_partitioned_df(spark, pages, PAGES.schema))
    return rows(extract_main_text(pages_df, **options), "page_id", "text")


@pytest.mark.parametrize("max_broadcast", [0, 1_000])
def test_removes_subtrees_only_on_hosts_where_they_recur(spark, max_broadcast):
    articles = [generate_text(seed, 20) for seed in range(10)]
    articles[:3] = [f"{article}</p><p>A much quoted line" for article in articles[:3]]
    urls = ["https://news.example/a", "HTTP://News.Example:8080/b?c"]
    pages = [
        (n, urls[n % 2], make_non_semantic_page(article))
        for n, article in enumerate(articles)
    ]
    pages.append((10, "https://other.example/", make_non_semantic_page("Alone")))
    assert texts(spark, pages, max_broadcast=max_broadcast) == [
        *enumerate(article.replace("</p><p>", " ") for article in articles),
        (10, "All the news Alone Tell a friend Imprint Terms of use"),
    ]


def test_removes_rotating_banners_but_keeps_equally_frequent_quotes(spark):
    articles = [
        f"{generate_text(n, 20)}</p><p>{'Quoted' if n < 8 else n}" for n in range(24)
    ]
    pages = [
        (
            n,
            f"https://a.example/{n}",
            make_non_semantic_page(article, slogan=f"Offer {n % 6}"),
        )
        for n, article in enumerate(articles)
    ]
    assert texts(spark, pages) == [
        (n, article.replace("</p><p>", " ")) for n, article in enumerate(articles)
    ]


def test_removes_small_section_footers_on_large_host_but_keeps_quotes(spark):
    def make_page(n: int) -> tuple[str, str]:
        if n < 300:
            return f"<div><p>Story {n}</div><div>Desk {n % 3}</div>", f"Story {n}"
        if n < 450:
            return f"<article><p>Story {n}<p>Quoted</article>", f"Story {n} Quoted"
        if n < 600:
            return "<div>" * (n % 3) + f"<p>Story {n}<p>Cited", f"Story {n} Cited"
        return f"<p>Story {n}", f"Story {n}"

    cases = [make_page(n) for n in range(25_000)]
    pages = [(n, f"https://a.example/{n}", html) for n, (html, _) in enumerate(cases)]
    assert texts(spark, pages) == [(n, text) for n, (_, text) in enumerate(cases)]


def test_removes_article_subtrees_only_if_on_nearly_every_page(spark):
    def make_page(n: int) -> str:
        quote = "<p>Often quoted</p>" * (n < 6)
        return f"<article><h1>Story {n}</h1>{quote}<div>Pass it on</div></article>"

    pages = [(n, f"https://a.example/{n}", make_page(n)) for n in range(10)]
    assert texts(spark, pages) == [
        (n, f"Story {n}" + " Often quoted" * (n < 6)) for n in range(10)
    ]


def test_handles_duplicate_pages_edge_cases_and_empty_input(spark):
    long_text = generate_text(0, 100_000)
    duplicates = [
        (n, f"https://a.example/{n}", f"<p>Same<div class=ad>{n}</div>")
        for n in range(8)
    ]
    edge_cases = [
        (8, None, f"<p>{long_text}"),
        (9, "https://a.example", None),
        (10, "", ""),
        (None, "x", "y"),
    ]
    assert texts(spark, [*duplicates, duplicates[7], *edge_cases]) == [
        (None, "y"),
        *((n, "Same") for n in [*range(8), 7]),
        (8, long_text),
        (9, ""),
        (10, ""),
    ]
    assert texts(spark, []) == []


def test_article_duplicated_across_urls_is_not_treated_as_template(spark):
    offer_pages = [
        f"<div><p>{ARTICLE_TEXT}</div><div>Offer {n}</div>" for n in range(3)
    ]
    view_count_pages = [
        f"<article><h1>Title</h1><p>{ARTICLE_TEXT}<p>{n} views</article>"
        for n in range(5)
    ]
    host_pages = [
        *(("a", html) for html in offer_pages),
        *(("b", html) for html in view_count_pages),
    ]
    pages = [
        (n, f"https://{host}.example/{n}", html)
        for n, (host, html) in enumerate(host_pages)
    ]
    assert [text for _, text in texts(spark, pages)] == [
        *(f"{ARTICLE_TEXT} Offer {n}" for n in range(3)),
        *(f"Title {ARTICLE_TEXT} {n} views" for n in range(5)),
    ]


@pytest.mark.parametrize("max_broadcast", [0, 1_000])
def test_keeps_featured_article_on_its_own_page_and_removes_long_footer(
    spark, max_broadcast
):
    def make_page(n: int, article: str, featured: str) -> tuple:
        body = f"<div><p>{article}</div><div>{featured}</div><div>{generate_text(1, 30)}</div>"
        return n, f"https://a.example/{n}", f"<title>{n}</title>{body}"

    pages = [
        make_page(0, ARTICLE_TEXT, ""),
        *(make_page(n, f"Note {n}", f"<p>{ARTICLE_TEXT}") for n in range(1, 6)),
    ]
    pages += [(None, None, "x"), (6, "https://a.example/", None), pages[5]]
    notes = [(n, f"Note {n}") for n in [1, 2, 3, 4, 5, 5]]
    expected = [(None, "x"), (0, ARTICLE_TEXT), *notes, (6, "")]
    assert texts(spark, pages, max_broadcast=max_broadcast) == expected


def test_removes_footer_longer_than_any_paragraph(spark):
    articles = [
        [generate_text(10 * n + line, 15) for line in range(4)] for n in range(1, 5)
    ]
    html_pages = [
        f"<div><p>{'<p>'.join(lines)}</div><div>{generate_text(0, 30)}</div>"
        for lines in articles
    ]
    pages = [(n, f"https://a.example/{n}", html) for n, html in enumerate(html_pages)]
    assert texts(spark, pages) == list(enumerate(map(" ".join, articles)))


def test_templates_match_brute_force_count(spark):
    rng = Random(0)
    blocks_by_page = [
        [f"<p>Block {b}" for b in range(20) if rng.random() < b / 20] for _ in range(60)
    ]
    pages = [
        (f"{n % 7 // 2}.example", f"<h1>{n}</h1>{''.join(blocks)}")
        for n, blocks in enumerate(blocks_by_page)
    ]
    pages_per_host = Counter(host for host, _ in pages)
    block_counts = Counter(
        (host, block)
        for (host, _), blocks in zip(pages, blocks_by_page)
        for block in blocks
    )
    recurring_blocks = [
        block
        for (host, block), n in block_counts.items()
        if n >= max(3, pages_per_host[host] / 2)
    ]
    pages_df = make_partitioned_df(spark, pages + pages[:9], "url string, html string")
    templates_df = find_templates(pages_df, TemplateThresholds(strict_share=2))
    assert rows(templates_df, "subtree") == sorted(
        Outline(block).subtrees()[0][:1] for block in recurring_blocks
    )


@pytest.fixture(scope="module")
def sample_articles(spark) -> list[tuple]:
    """Return each sample page along with the text inside its article element."""
    articles = []
    for page_id, url, html in rows(PAGES.read(spark, get_sample_data_dir("sf0.1"))):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        articles.append((page_id, url, html, text))
    return articles


def test_extraction_job_returns_exact_article_text(spark, sample_articles):
    extracted_df = extract_articles(spark, get_sample_data_dir("sf0.1"))
    expected = [
        (page_id, url, text, len(text)) for page_id, url, _, text in sample_articles
    ]
    assert rows(extracted_df, "page_id", "url", "text", "n_chars") == expected


def test_extracts_articles_by_subtree_frequency_without_semantic_markup(
    spark, sample_articles, tmp_path
):
    def strip_semantic_markup(page_id: int, url: str, html: str) -> tuple:
        """Assign the page to one of two large hosts and strip semantic tags, links and classes."""
        host = f"{page_id % 2}.example"
        untitled_html = re.sub("<(/?)h1>", r"<\1p>", html)
        plain_html = re.sub(
            r"<(/?)(?:nav|article|footer|div)\b[^>]*>", r"<\1div>", untitled_html
        )
        return (
            page_id,
            host,
            re.sub(r"</?a\b[^>]*>", "", plain_html).replace(url.split("/")[2], host),
        )

    pages_df = make_partitioned_df(
        spark,
        [strip_semantic_markup(*page) for *page, _ in sample_articles],
        PAGES.schema,
    )
    pages_df.write.parquet(str(tmp_path / PAGES.file_name))
    extracted_df = extract_articles(spark, str(tmp_path))
    expected = [(page_id, text, 0) for page_id, *_, text in sample_articles]
    assert rows(extracted_df, "page_id", "text", "markup_chars") == expected
    empty_templates_df = make_partitioned_df(
        spark, [], "host long, subtree long, place long"
    )
    baseline_df = extract_main_text(pages_df, empty_templates_df)
    assert not set(rows(baseline_df, "page_id", "text", "markup_chars")) & set(expected)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a&amp;b &#233;\n\t c</p><p>un<b>broken</b><br>next",
            "a&b é c unbroken next",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->text',
            "text",
        ),
        ("<nav>n</nav><header>h</header><p>text<aside>s</aside><footer>f", "text"),
        (
            "<div>out</div><article><header><h1>Title</h1></header>body</article>",
            "Title body",
        ),
        (
            "<main>text<div id=readerComments><article>nice</article></div></main>out",
            "text",
        ),
        (
            "<header>Site</header><main><div class=post-header>Title</div>body",
            "Title body",
        ),
        ("<form><article><h1>a</h1>b<form>name<input></form></article></form>", "a b"),
        (
            "<div class='post has-sidebar'>text<div class=cookie-bar>ok?</div></div>",
            "text",
        ),
        (
            "<ul><li><a>one</a><li><a>two</a><li><a>three</a></ul><p>see <a>this</a>",
            "see this",
        ),
        (
            "<p hidden>x<p style='display: none'>y<p>1 < 2 &amp;amp; z</i></div>",
            "1 < 2 &amp; z",
        ),
        ("<article>one</article><article>two</article><![what]>", "one two"),
        pytest.param("<div>" * 5_000 + "deep", "deep", id="deep nesting"),
        ("a<!-->b<!--->c<!-- <p> --!>d<!-- never closed", "abcd"),
        pytest.param(
            f"&#{'0' * 5_000}65;&#{'1' * 5_000};z", "A\ufffdz", id="long references"
        ),
    ],
)
def test_markup_rules(html, expected):
    assert Outline(html).main_text().text == expected


@pytest.mark.parametrize(
    "html",
    [
        '<div class="content-sidebar-wrap"><p>{}</p><div class=sidebar>s</div></div>',
        "<form><nav>n</nav><div>{}</div></form>",
        "<form><div><h1>{}</h1></div></form><form>Search</form>",
        "<div class=widget><h1>{}</h1></div><div class=widget>Weather</div>",
        '<article><section id="related-work">{}</section></article>',
        '<article><h2 id="social-security">{}</h2></article>',
        '<article><h2 id="market-share">{}</h2><div class=share-buttons>s</div></article>',
        '<article><h2 id="cookies">{}</h2></article>',
        '<article><span class="hljs-comment">{}</span></article>',
        '<article><pre><span class="token comment">{}</span></pre></article>',
        "<main><p>{}</p></main><article>A teaser</article>",
        "<main><p>{}</p></main><article><h1>A teaser</h1></article>",
        "<main>A teaser</main><article>{}</article>",
        "<article>{}<section id=disqus_thread>A reader says</section></article>",
        "<p>{0}<div id=comments>{0} {0} {0} {0} {0}</div>",
    ],
)
def test_extracts_article_despite_misleading_wrappers_attributes_and_siblings(html):
    assert Outline(html.format(ARTICLE_TEXT)).main_text().text == ARTICLE_TEXT


def test_handles_deeply_nested_unclosed_article_and_nav_tags():
    depth = 50_000
    outline = Outline("<article>a" * depth + "<nav>b" * depth)
    assert outline.main_text().text.split() == ["a"] * depth
