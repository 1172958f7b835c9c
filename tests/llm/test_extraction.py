"""Tests for article extraction. All pages are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus, plain
from triplake.llm.extraction import extract_articles
from triplake.llm.html_lines import parse_page
from triplake.llm.page_diff import Layout, common_lines

PAGE_SCHEMA = "page_id long, url string, html string"
LEGAL_BOILERPLATE = (
    "Everything on this site is provided as it is, and may change without any notice. "
    * 4
)
LINES = st.lists(st.sampled_from("abcd"), max_size=14)

# Only the last template uses semantic markup. `noise` differs from page to page.
SITE_TEMPLATES = {
    "flat.example.org": f"<p>Welcome, reader<h1>{{title}}</h1>{{body}}<p>{LEGAL_BOILERPLATE}",
    "table.example.org": (
        "<table><tr><td>Home<br>About us<td><h1>{title}</h1>{body}<div>Tell a friend</div>"
        f"<tr><td>{LEGAL_BOILERPLATE}</table>"
    ),
    "boxes.example.org": (
        '<div class="x1"><a href="/">{noise}</a></div><div class="x2"><h1>{title}</h1>'
        '<div class="x3">{body}</div><div class="x4"><h3>What readers say</h3>'
        f"<div><p>{{noise}}</div><div><p>{{noise}}!</div></div></div><div>{LEGAL_BOILERPLATE}</div>"
    ),
    "marked.example.org": (
        '<form><div class="page has-sidebar"><header>{noise}</header><nav>{noise}</nav><article>'
        '<header><h1>{title}</h1></header>{body}<div class="adSlot">{noise}</div>'
        '<p class="x">Tell a friend</p><section id="comments"><article><p>{noise}</article>'
        "</section></article><aside>{noise}</aside><footer>{noise}</footer></div></form>"
    ),
}


def extract_single_page(html):
    return Layout(parse_page(html)).article(set())


@settings(deadline=None, max_examples=300)
@given(LINES, LINES)
def test_common_lines_are_a_longest_common_subsequence(left, right):
    lcs = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            lcs[i + 1][j + 1] = max(lcs[i][j] + (a == b), lcs[i][j + 1], lcs[i + 1][j])
    indices = sorted(common_lines(left, right))
    right_iter = iter(right)
    assert len(indices) == lcs[-1][-1]
    assert all(left[index] in right_iter for index in indices)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<p> a &amp;lt; b\n\t&eacute;&#x41; <b>c</b>d </p>", ["a &lt; b éA cd"]),
        (
            '<title>T</title><script>x="</p>"</script><style>p{}</style><p>a<!-- b -->c',
            ["ac"],
        ),
        (
            "<article><p><b>one<br><p>two</p><ul><li>x<li>y</ul>",
            ["one", "two", "x", "y"],
        ),
        (
            '<p>a<span hidden>b</span><button>c</button><i style="display: none">d</i>',
            ["a"],
        ),
        ('<article><p title="1 > 0">1 < 2<![if x]><![?]></div></span>', ["1 < 2"]),
        ("<nav>a</nav><article></article><footer>b</footer>", []),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["references", "invisible", "unclosed", "hidden", "broken", "empty", "deep"],
)
def test_extracts_text_lines_from_html(html, lines):
    assert extract_single_page(html) == lines


@pytest.mark.parametrize("partitions", ["1", "23"])
def test_removes_boilerplate_across_sites_and_partition_boundaries(spark, partitions):
    rng, rows, expected = random.Random(1), [], {}
    for page_id in range(120):
        host = rng.choice([*SITE_TEMPLATES, "flat.example.org"])
        title, noise, *paragraphs = (
            " ".join(corpus.words(rng, n)) for n in (4, 6, 30, 40, 20)
        )
        paragraphs.insert(1, "A sentence that every article quotes.")
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        url = f"{rng.choice(['http', 'HTTPS'])}://{host}/{rng.choice('ab')}/{page_id}?from=feed"
        rows.append(
            (
                page_id,
                url,
                SITE_TEMPLATES[host].format(title=title, body=body, noise=noise),
            )
        )
        expected[page_id] = "\n".join([title, *paragraphs])
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    articles_df = extract_articles(
        session.createDataFrame(rows, PAGE_SCHEMA).selectExpr("*", "1 AS key")
    )
    assert {row.page_id: row.text for row in articles_df.collect()} == expected
    assert articles_df.count() == len(rows)


def test_partner_is_nearest_other_page_on_same_host(spark):
    urls = [
        "a.example/blog/x",
        "a.example/news/1",
        "u@A.example:80/news/2",
        "b.example/news/3",
    ]
    rows = [
        (page_id, f"https://{url}", f"<p>Page {page_id}")
        for page_id, url in enumerate(urls)
    ]
    articles_df = extract_articles(spark.createDataFrame(rows, PAGE_SCHEMA))
    assert dict(
        plain.collect_row_counts(articles_df, "page_id", "partner_id").keys()
    ) == {0: 1, 1: 2, 2: 1, 3: None}


def test_handles_query_strings_for_distinct_and_duplicate_pages(spark):
    def make_page(page_id, query, topic):
        html = f"<p>Welcome<h1>{topic}</h1><p>All there is to say on {topic}.<p>Visit {page_id}"
        return page_id, f"http://a.example/index.php?{query}", html

    rows = [
        make_page(1, "id=1", "cats"),
        make_page(2, "id=2", "dogs"),
        make_page(3, "id=2&from=feed", "dogs"),
    ]
    articles = (
        extract_articles(spark.createDataFrame(rows, PAGE_SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    assert [row.partner_id for row in articles] == [2, 1, None]
    assert ["Welcome" in row.text for row in articles] == [False, False, True]
    assert all("All there is to say" in row.text for row in articles)


def test_handles_edge_case_pages(spark):
    long_page_lines = [f"line {i % 700}" for i in range(3000)]
    rows = [
        (1, "http://copies.example/a", "<p>The same story"),
        (1, "http://copies.example/a", "<p>The same story"),
        (2, "http://copies.example/b", "<p>The same story"),
        (3, None, "<p>No address"),
        (None, "not a URL", "No markup"),
        (4, "http://empty.example/a", None),
        (5, "http://empty.example/b", ""),
        (6, "http://long.example/a", "<article><p>" + "<p>".join(long_page_lines)),
        (
            7,
            "http://long.example/b",
            "<article><p>" + "<p>".join(long_page_lines[::-1]),
        ),
    ]
    assert plain.collect_row_counts(
        extract_articles(spark.createDataFrame(rows, PAGE_SCHEMA)), "page_id", "text"
    ) == {
        (1, "The same story"): 2,
        (2, "The same story"): 1,
        (3, "No address"): 1,
        (None, "No markup"): 1,
        (4, ""): 1,
        (5, ""): 1,
        (6, "\n".join(long_page_lines)): 1,
        (7, "\n".join(long_page_lines[::-1])): 1,
    }


def test_handles_empty_input(spark):
    assert extract_articles(spark.createDataFrame([], PAGE_SCHEMA)).isEmpty()
