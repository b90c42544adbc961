"""Tests for HTML line extraction and removal of boilerplate shared by neighbouring pages."""

import random
import tracemalloc
from functools import cache
from itertools import product
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelscore.llm import alignment
from reelscore.llm.alignment import longest_common_subsequence
from reelscore.llm.html_lines import extract_main_lines
from reelscore.llm.page_text import extract_main_text
from reelscore.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import SCHEMAS, make_sentence

ARTICLE_LINES = [make_sentence("first", 30), make_sentence("second", 30)]
BOILERPLATE_TEXT = make_sentence("chatter", 400)
TEASER_HTML = "<article><h2>Next week</h2><p>More of the same.</p></article>"
# HTML templates from which only the article, inserted at the {} placeholder, must be extracted.
LAYOUTS = [
    "<article class='post comments-open'>{}</article>",
    "<article class='post sponsored'>{}</article><div class=ad>Buy</div>",
    f"<div class=content-sidebar-wrap><article>{{}}</article><div id=sidebar>{TEASER_HTML}</div></div>",
    "<div class=sticky-footer><article>{}</article></div><p>Small print</p>",
    "<div id=right-sidebar>{}<div class=sidebar>Weather</div></div>",
    f"<form><label>Search</label><article>{{}}</article><div id=comments>{BOILERPLATE_TEXT}</div></form>",
    "<form id=page><nav>Start</nav>{}</form>",
    "<nav>Never closed<article>{}</article>",
    f"{TEASER_HTML}<main>{{}}</main>{TEASER_HTML}",
    "<article><section id=related-work>{}</section></article>",
    "<article><article>{}</article></article>",
    f"<article>{{}}</article><section id=comments><article>{BOILERPLATE_TEXT}</article></section>",
    f"{{}}<ol class=comment-list><li><article>{BOILERPLATE_TEXT}</article></ol><aside>{BOILERPLATE_TEXT}</aside>",
    f"<article>{{}}</article><form><p>{BOILERPLATE_TEXT}</form><div class=left-sidebar>{BOILERPLATE_TEXT}</div>",
    "{}",
]
INT_LIST_STRATEGY = st.lists(st.integers(0, 5), max_size=30)


def to_html_paragraphs(lines):
    return "".join(f"<p>{line}</p>" for line in lines)


@given(INT_LIST_STRATEGY, INT_LIST_STRATEGY, st.sampled_from([1, 3, 8, 8_192]))
def test_alignment_is_longest_common_subsequence(left, right, strip_width):
    @cache
    def lcs_length(i, j):
        if not (i and j):
            return 0
        matched = lcs_length(i - 1, j - 1) + (left[i - 1] == right[j - 1])
        return max(matched, lcs_length(i - 1, j), lcs_length(i, j - 1))

    with patch.object(alignment, "COLUMNS_PER_STRIP", strip_width):
        indices = longest_common_subsequence(left, right)
        right_iter = iter(right)
    assert indices == sorted(set(indices)) and all(
        left[i] in right_iter for i in indices
    )
    assert len(indices) == lcs_length(len(left), len(right))


def test_aligning_100_000_shared_lines_stays_within_memory_limit():
    left = list(range(100_000))
    right = [*left[-3:], *left[5:-3], *left[:5]]
    tracemalloc.start()
    try:
        indices, (_, peak) = (
            longest_common_subsequence(left, right),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert indices == left[5:-3] and peak < 50 * 2**20


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<P>a<B>b</B>\n <i>c</i><p>d &lt;p&gt;&nbsp;&#233;<br>1 <2",
            ["ab c", "d <p> é", "1 <2"],
        ),
        (
            '<script>"</p>x"</script><style>p{}</style><!-- <p>no -->a<img alt="x>y">b',
            ["ab"],
        ),
        ("<header>no</header><main><header><h1>a</h1></header></main>", ["a"]),
        (
            "<div class='top-ad x'><div>no</div>no</div><div class=headline>a</div>",
            ["a"],
        ),
        (
            "<div class='has-sidebar'>a<div hidden>no</div><p style='display: none'>no</div>",
            ["a"],
        ),
        (
            "<article>a<article>no</article><section id=comments>no</section>b</article>",
            ["a", "b"],
        ),
        (
            "<p>a <button>no</button>b</div></p></p><form><p>no</form>c<script>no",
            ["a b", "c"],
        ),
        ("<ul class=menu><li>no<li>no</ul><table><tr><td>a<td>b</table>", ["a", "b"]),
        (
            "<p>Up <span class=share-price>42</span> today<span class=ad>no</span>",
            ["Up 42 today"],
        ),
        ("<pre>a <span class=comment># b</span></pre>", ["a # b"]),
        (f"<article>a</article><div class=footer>{ARTICLE_LINES[0]}</div>", ["a"]),
        (
            f"<nav>no</nav><article></article><div class=cookie-notice>{ARTICLE_LINES[0]}</div>",
            [],
        ),
    ],
)
def test_main_lines_exclude_boilerplate_elements(html, expected):
    assert extract_main_lines(html)[0] == expected


@pytest.mark.parametrize("frame", ["{}", "<main>{}</main>"])
def test_teaser_does_not_replace_content_without_article_tag(frame):
    assert (
        extract_main_lines(
            frame.format(to_html_paragraphs(ARTICLE_LINES) + TEASER_HTML)
        )[0][:2]
        == ARTICLE_LINES
    )


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<script ", "<a b='", "<", "</p>", "<b class=x "]
)
def test_malformed_html_parses_in_linear_time(piece):
    assert extract_main_lines(f"<p>kept<p>{piece * 200_000}")[0][0] == "kept"


@pytest.fixture(scope="module")
def site(spark):
    """Return a function that looks up a host's actual and expected texts, keyed by URL."""
    pages, expected = [], {}

    def add_page(url, lines, template, title=None):
        body = template.format(to_html_paragraphs(lines))
        pages.append((len(pages), url, f"<title>{title or url}</title>{body}"))
        expected[url] = "\n".join(lines)

    plain_layout = (
        "<div>Welcome to us</div><div><a href=/>Start</a></div>{}<div>Small print</div>"
    )
    for n in range(150):
        quoted = ["A line that a few articles quote."] * (n in (70, 71))
        add_page(
            f"https://plain.example/news/{n:03}",
            [make_sentence(n, 30), *quoted],
            plain_layout,
        )
    for n in range(2):
        add_page(
            f"http://PLAIN.example:80/shop/{n}",
            [make_sentence(-n - 1, 30)],
            "<div>Basket</div>{}",
        )
    for n in range(20):
        quoted = ["A line that half of the articles quote."] * (n % 2)
        add_page(
            f"//marked.example/{n}",
            [make_sentence(n, 30), *quoted],
            "<article>{}<p>Like us</article>",
        )
    for n_pages in range(3, 9):
        for n in range(n_pages):
            lines = [
                make_sentence(n, 30),
                *["A line that all articles but one quote."] * (n > 0),
            ]
            add_page(
                f"//small{n_pages}.example/{n}", lines, "<main>{}<p>Like us</main>"
            )
    for n in range(2):
        add_page(
            f"//pair.example/{n}",
            [make_sentence(n, 30), "A line that both quote."],
            "<main>{}</main>",
        )
    for (layout_id, layout), n_pages in product(enumerate(LAYOUTS), (2, 8, 9, 50)):
        for n in range(n_pages):
            add_page(
                f"//retitled{layout_id}-{n_pages}.example/{n}", ARTICLE_LINES, layout
            )
            add_page(
                f"//revised{layout_id}-{n_pages}.example/{n}",
                [f"Edition {n}", *ARTICLE_LINES],
                layout,
            )
    menu = [f"Section number {n}" for n in range(40)]
    for name, lines in [
        ("full", menu + ARTICLE_LINES),
        ("print", ARTICLE_LINES),
        ("text", ARTICLE_LINES + menu[:0:-2]),
    ]:
        add_page(f"//views.example/{name}", lines, "{}")
    for n in range(2):
        add_page(
            f"//huge.example/{n}", [f"Edition {n}", *map(str, range(100_000))], "{}"
        )
    for n in range(12):
        ad_html = f"<div class=ad>Advert {n % 9}</div>"
        add_page(
            f"https://copies.example/a?visit={n}",
            [make_sentence(0, 30)],
            plain_layout + ad_html,
            "A",
        )
    add_page("https://copies.example/b", [make_sentence(1, 30)], plain_layout)
    add_page("https://alone.example/", ["Welcome to us", make_sentence(0, 30)], "{}")

    result_df = extract_main_text(
        create_local_df(spark, pages, SCHEMAS["pages"])
    ).select("url", "text")
    text_maps = dict(result_df.collect()), expected
    return lambda host: [
        {url: text for url, text in texts.items() if host in url.lower()}
        for texts in text_maps
    ]


@pytest.mark.parametrize(
    "host", "plain marked small pair retitled revised views huge copies alone".split()
)
def test_removes_boilerplate_and_preserves_articles(site, host):
    actual, expected = site(host)
    assert actual == expected


def test_pairing_and_voting_match_brute_force(spark, nothing_fits):
    # All pages draw their lines from one list in the same order, so shared lines always align.
    rng, pages = random.Random(1), []
    for n in range(400):
        host, folder = rng.choice("aaaaaaabbc" + str(n // 9 % 9)), rng.choice("xxxyz")
        template = [
            f"{folder} menu {i}" for i in range(6) if rng.random() < 1.1 - i / 8
        ]
        article = [make_sentence(rng.choice([n, n, n // 20]), rng.choice([3, 30]))]
        path = f"/{folder}{rng.choice(['', '/old', f'/{n % 30}'])}/{n:03}"
        pages.append((host, path, ("Welcome", *template, *article), host == "b"))
    rows = [
        (
            n,
            f"https://{host}{path}",
            "<main>" * has_main_tag + to_html_paragraphs(lines),
        )
        for n, (host, path, lines, has_main_tag) in enumerate(pages)
    ]
    actual = sorted(
        extract_main_text(create_local_df(spark, rows, SCHEMAS["pages"])).collect()
    )
    assert [row.text for row in actual] == brute_force.remove_boilerplate(pages)
    assert len({row.n_shared_lines for row in actual}) > 5
