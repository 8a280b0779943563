import random
import re
from collections import Counter
from functools import cache
from html import unescape

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import generate_text, tally, with_conflicting_columns
from tripline.llm.alignment import longest_common_subsequence
from tripline.llm.html_extraction import extract_main_text
from tripline.llm.html_lines import FURNITURE, extract_lines
from tripline.llm.queries import page_texts
from tripline.llm.tables import CORPUS_SCHEMAS


def run_extraction(spark, rows):
    pages = spark.createDataFrame(rows, CORPUS_SCHEMAS["pages"]).coalesce(3)
    return extract_main_text(with_conflicting_columns(pages))


def generate_paragraphs(seed):
    return [" ".join(generate_text(f"{seed} {part}", 25).split()) for part in range(2)]


def build_plain_page(*lines):
    """Build a page with one ``<div>`` per line and no semantic markup."""
    return "".join(f"<div>{line}</div>" for line in lines)


def test_alignment_returns_longest_common_subsequence():
    @cache
    def lcs_length(a, b):
        if not a or not b:
            return 0
        return (
            1 + lcs_length(a[1:], b[1:])
            if a[0] == b[0]
            else max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        )

    rng = random.Random(0)
    for _ in range(500):
        first, second = (
            tuple(rng.choices(range(5), k=rng.randint(0, 20))) for _ in range(2)
        )
        indices, second_iter = longest_common_subsequence(first, second), iter(second)
        assert indices == sorted(set(indices)) and len(indices) == lcs_length(
            first, second
        )
        assert all(first[index] in second_iter for index in indices)


@pytest.mark.parametrize(
    "html, lines",
    [
        ("<p>a &amp;lt; <b>b</b>c\n\t&#233;<p><i>d<br>e", ["a &lt; bc é", "d", "e"]),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>c -->a < b',
            ["a < b"],
        ),
        (
            '<p title="a > b">text <button>Like</button> goes on<script>never closed',
            ["text goes on"],
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            '<div class="cookie-notice">c</div><p class=ad>x<p class="lead shadow">a<p hidden>h',
            ["a"],
        ),
        (
            'out<article><header><h1>t</h1></header><p>a<div id="comments"><article>c</article></div>',
            ["t", "a"],
        ),
        (
            '<body class="nav-open"><div class="has-sidebar"><ul><li>a<li>b</ul></span></div>',
            ["a", "b"],
        ),
        (
            "<form><p>x</p><main><table><tr><td>a<td>b<tr><td>c</table></main></form>",
            ["a", "b", "c"],
        ),
        (
            "<div><a>Home</a> | <a>Shop</a></div><h1><a>t</a></h1><p><a>see</a> this<p>-",
            ["t", "see this", "-"],
        ),
        (
            '<div class="sidebar-left"><nav>n</nav><article class="tag-ads"><p>a<aside>s</aside></article>',
            ["a"],
        ),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"], id="endless references"
        ),
    ],
)
def test_extracts_content_lines_from_markup(html, lines):
    assert [
        line.text for line in extract_lines(html) if line.role != FURNITURE
    ] == lines


def test_diffing_removes_template_of_nearest_site_section(spark):
    rows, expected = [], Counter()
    for i in range(400):
        host = "big.example" if i % 10 else "small.example"
        section = ["news", "shop", "wiki"][i % 3]
        first, second = generate_paragraphs(i)
        html = build_plain_page(
            host, f"{section} menu", first, f"More {section}", second, "Imprint"
        )
        rows.append((i, f"https://{host}/{section}/{i}", html))
        expected[i, f"{first}\n{second}", 4] += 1
    assert (
        tally(run_extraction(spark, rows), "page_id", "text", "n_shared_lines")
        == expected
    )


def test_handles_duplicates_single_page_hosts_and_edge_cases(spark):
    many_lines = [f"line {i % 5000}" for i in range(30_000)]
    page = build_plain_page("Menu", *generate_paragraphs(1))
    other_page = build_plain_page("Menu", *generate_paragraphs(2))
    article = "<article><p>Both say this.</p><p>{}</p><div>Print this</div></article>"
    cases = [
        (1, "http://a.example/1", page, generate_paragraphs(1)),
        (1, "http://a.example/1", page, generate_paragraphs(1)),
        (None, "http://A.example/1?print", page, generate_paragraphs(1)),
        (2, "http://a.example/2", other_page, generate_paragraphs(2)),
        (3, "http://alone.example/", page, ["Menu", *generate_paragraphs(1)]),
        (4, None, page, ["Menu", *generate_paragraphs(1)]),
        (5, "no scheme", other_page, ["Menu", *generate_paragraphs(2)]),
        (6, "http://a.example/3", None, []),
        (7, "http://b.example/1", build_plain_page(*many_lines), many_lines),
        (
            8,
            "http://b.example/2",
            build_plain_page(*many_lines, "Edited"),
            [*many_lines, "Edited"],
        ),
        (
            9,
            "http://c.example/1",
            article.format(generate_paragraphs(3)[0]),
            ["Both say this.", generate_paragraphs(3)[0]],
        ),
        (
            9,
            "http://c.example/2",
            article.format(generate_paragraphs(4)[0]),
            ["Both say this.", generate_paragraphs(4)[0]],
        ),
        (10, "http://d.example/", "<div><b>" * 20_000 + "deep", ["deep"]),
    ]
    actual = tally(
        run_extraction(spark, [case[:3] for case in cases]), "page_id", "url", "text"
    )
    assert actual == Counter(
        (page_id, url, "\n".join(lines)) for page_id, url, _, lines in cases
    )


def test_extracts_article_text_from_corpus_pages(spark, corpus_dir):
    def build_expected_row(page_id, url, html):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        return page_id, url, text, len(text)

    expected = Counter(
        build_expected_row(**page)
        for page in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    )
    assert (
        tally(page_texts(spark, corpus_dir), "page_id", "url", "text", "n_chars")
        == expected
    )


def test_handles_empty_input(spark):
    assert run_extraction(spark, []).collect() == []
