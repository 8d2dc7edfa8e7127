"""Test main-text extraction. All pages built here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import prose, stored
from tests.support import collect_rows, values
from tillhouse.llm.page_differences import _lcs_lengths, lcs_indices, extract_main_text
from tillhouse.llm.queries import page_articles


def make_pages_df(spark, rows):
    df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(3)
    return df.selectExpr("*", "1 AS key", "2 AS text", "3 AS title", "4 AS cell")


def make_article_text(seed):
    return "\n".join(f"{line} {seed}" for line in prose(seed, 30).split("\n"))


def make_non_semantic_page(site, seed):
    """Build a page whose markup does not distinguish article text from boilerplate."""
    lines = [
        f"Welcome to {site}",
        "Home - News",
        *make_article_text(seed).split("\n"),
        f"(c) {site}",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abcd", max_size=20), st.text("abce", max_size=20))
def test_alignment_is_longest_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        previous_row, row = row, [0]
        for n, right_item in enumerate(right):
            row.append(
                previous_row[n] + 1
                if left_item == right_item
                else max(row[-1], previous_row[n + 1])
            )
    indices = lcs_indices(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == row[-1]
    assert all(left[n] in right_iter for n in indices)
    assert _lcs_lengths(left, right, strip=3).tolist() == row


def test_page_diff_removes_boilerplate_without_semantic_markup(spark):
    def get_site(n):
        return ["big.example/news", "BIG.example:8080/shop", f"h{n % 7}.example"][n % 3]

    urls = [f"https://{'www.' * (n % 2)}{get_site(n)}/{n}" for n in range(600)]
    rows = [
        (n, url, make_non_semantic_page(get_site(n), n)) for n, url in enumerate(urls)
    ]
    actual = values(
        extract_main_text(make_pages_df(spark, rows)),
        "page_id",
        "text",
        "n_shared_lines",
    )
    assert actual == [(n, make_article_text(n), 3) for n in range(600)]


def test_page_diff_ignores_duplicates_and_other_hosts(spark):
    rows = [
        (1, "http://a.example/x", make_non_semantic_page("a", 1)),
        (1, "http://a.example/x", make_non_semantic_page("a", 1)),
        (2, "http://a.example/x?ref=feed", make_non_semantic_page("a", 1)),
        (3, "http://a.example/y", make_non_semantic_page("a", 3)),
        (4, "http://b.example/y", make_non_semantic_page("a", 4)),
    ]
    actual = values(
        extract_main_text(make_pages_df(spark, rows), reach=3),
        "page_id",
        "text",
        "partner_ids",
    )
    assert [row[1:] for row in actual[:3]] == [(make_article_text(1), [3])] * 3
    assert actual[4][1].startswith("Welcome to a\n") and actual[4][2] == []


def test_keeps_paragraph_shared_by_two_pages_and_drops_one_shared_by_all(spark):
    def make_page(n):
        quote = "<p>A quoted line.</p>" * (n in (3, 4))
        return f"<article><p>Story {n}</p>{quote}<p>Tell a friend.</p><div>Print</div></article>"

    rows = [(n, f"http://a.example/{n}", make_page(n)) for n in range(7)]
    text_by_page_id = dict(
        values(extract_main_text(make_pages_df(spark, rows)), "page_id", "text")
    )
    assert text_by_page_id[3] == "Story 3\nA quoted line."


MARKUP_CASES = {
    None: "",
    "": "",
    "just  text": "just text",
    "<p>a &amp;amp; b&nbsp;&#233;\n c<b>d</b> <i>e</i><br>f<p>1 < 2": "a &amp; b é cd e\nf\n1 < 2",
    "<head><title>t</title><body><script>x='</p>'</script><style>p{}</style><!-- c -->a": "a",
    "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>z": "a",
    "<p class='ad'>buy<p>a<ul><li class=promo>buy<li>b</ul><div hidden>x</div>": "a\nb",
    "<div class='has-sidebar'><a href=/>Home</a><p>see <a>this</a></p></div>": "see this",
    "<h1>T</h1>x<article><header>N</header><p>a</p><div id=comments><p>c</div>": "T\nN\na",
    "<p><span class=ad>buy</span> a <span class=share>now</span> b</p>": "a b",
    "<![if x]><![bogus[ y ]]></div></p>a": "a",
    "<div>" * 5000 + "<p>long</p>" * 20_000: "\n".join(["long"] * 20_000),
}


@pytest.mark.parametrize("cases", [MARKUP_CASES, {}])
def test_extracts_text_from_markup_without_comparison_pages(spark, cases):
    rows = [
        (n or None, [None, "", "/only/a/path"][n % 3], body)
        for n, body in enumerate(cases)
    ]
    actual = values(extract_main_text(make_pages_df(spark, rows)), "page_id", "text")
    assert [text for _, text in actual] == list(cases.values())


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    rows_by_page_id = {
        row["page_id"]: row for row in collect_rows(page_articles(spark, sample_dir))
    }
    for page in stored(sample_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        row = rows_by_page_id.pop(page["page_id"])
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            text,
            len(text),
        )
    assert not rows_by_page_id
