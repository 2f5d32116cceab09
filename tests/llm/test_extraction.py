"""Test main text extraction on synthetic sites and the sample data."""

import html
import random
import re

import pytest
from pyspark.sql.functions import lit

from paddock.llm import queries
from paddock.llm.extraction import extract_main_texts
from tests.llm.corpora import CONFLICTING_COLUMNS, collect_by_id, generate_random_text

PAGE_SCHEMA = "page_id bigint, url string, html string"

SINGLE_PAGE_CASES = [
    (None, ""),
    ("", ""),
    ("just  text &amp; 1 < 2", "just text & 1 < 2"),
    ("<nav><a href=/>Home</a></nav><script>unfinished", ""),
    (
        "<P>un<b>broken</B>\n word<br>next<p title='a>b'>&#233;&lt;p&gt;<!-- <p>no --></div></p>",
        "unbroken word next é<p>",
    ),
    (
        "<ul><li>a<li>b<ul><li>c</ul><li>d</ul><table><tr><td>e<td>f<tr><td>g</table>",
        "a b c d e f g",
    ),
    (
        "<p>shown <span hidden>not</span> too<p style='display: none'>not<p>last",
        "shown too last",
    ),
    ("<p>keep <span class='ad'>buy</span> this", "keep this"),
    (
        "<form><div class='with-sidebar'><h1>Title</h1><p>The body.</p></div></form>",
        "Title The body.",
    ),
    (
        """<header><h1>Site</h1></header><div id=cookieNotice>We use cookies</div><main><article><header><h1>Title</h1>
        </header><p>Body <a href=x>link</a>.</p><aside>More</aside><div class=ad-slot>Buy</div><form>Sign up</form>
        <h2>Part</h2><p>End</p></article><section class=comments><article>A much longer comment than the body is.
        </article></section></main><footer>Legal</footer>""",
        "Title Body link. Part End",
    ),
    (
        "<div><div><h1>Title</h1><p>The first paragraph.<p>The second.</div>"
        "<div><div>Nice!</div><div>No.</div></div></div>",
        "Title The first paragraph. The second.",
    ),
    (
        "<div><section><h1>Title</h1><p>The long part.</section><section><p>End.</section></div>",
        "Title The long part. End.",
    ),
    ("<div>" * 5000 + "deep" + "<p>word" * 50_000, "deep" + " word" * 50_000),
]


def run_extraction(spark, pages):
    df = spark.createDataFrame(pages, PAGE_SCHEMA).coalesce(2)
    return collect_by_id(
        extract_main_texts(
            df.withColumns(
                {name: lit(1) for name in [*CONFLICTING_COLUMNS, "text", "site"]}
            )
        ),
        "text",
    )


def test_edge_case_pages_without_url(spark):
    pages = [
        (page_id, [None, ""][page_id % 2], page)
        for page_id, (page, _) in enumerate(SINGLE_PAGE_CASES)
    ]
    actual = run_extraction(spark, [*pages, pages[2], (None, None, "no id")])
    assert actual == {
        page_id: text for page_id, (_, text) in enumerate(SINGLE_PAGE_CASES)
    }


@pytest.mark.usefixtures("no_broadcasts")
def test_entropy_removes_boilerplate_without_semantic_markup(spark):
    rng, pages, expected = random.Random(0), [], {}
    for host in ("a.example.com", "b.example.com"):
        header, ad, footer, shared_paragraph = (
            generate_random_text(rng, n_words) for n_words in (150, 10, 30, 6)
        )
        for page_number in range(12):
            paragraphs = [
                generate_random_text(rng, 25),
                shared_paragraph,
                *(generate_random_text(rng, 20) for _ in range(page_number % 3)),
            ]
            first, *rest = (f"<p>{text}</p>" for text in paragraphs)
            body = f"{first}<div>{ad}</div>{''.join(rest)}"
            page = f"<div>{header}</div><div>{body}</div><div><p>{footer} {page_number % 2}</div>"
            expected[len(pages)] = " ".join(paragraphs)
            pages.append(
                (
                    len(pages),
                    f"https://{host.upper() if page_number % 2 else host}:80/{page_number}",
                    page,
                )
            )
    assert run_extraction(spark, pages) == expected


def test_keeps_article_when_all_site_pages_are_identical(spark):
    page = "<nav>Menu</nav><article><h1>Title</h1><p>Same text.</p><ul><li>Item</ul></article>"
    duplicate_pages = [
        (page_id, f"http://example.org/{page_id}", page) for page_id in range(5)
    ]
    assert set(run_extraction(spark, duplicate_pages).values()) == {
        "Title Same text. Item"
    }


def test_empty_table(spark):
    assert run_extraction(spark, []) == {}


def test_query_extracts_sample_articles(spark, sample_dir):
    expected = {}
    for page_id, url, page in queries.load(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id] = (url, text, len(text))
    assert (
        collect_by_id(queries.page_texts(spark, sample_dir), "url", "text", "n_chars")
        == expected
    )
