import html
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from afterbell.llm import queries
from afterbell.llm.corpus import read_pages
from afterbell.llm.html_extraction import (
    Weights,
    find_max_subarray,
    extract_main_text,
    learn_weights,
)
from afterbell.llm.html_tokens import TAG, iter_token_views
from tests.llm.documents import EDGE_CASE_ROWS, documents, generate_text, count_values

MENU_HTML = "<ul>" + "<li><a href='/'>Home</a></li>" * 6 + "</ul>"
FIRST = generate_text(40, 1)
SECOND = generate_text(30, 2)
CHATTER = generate_text(90, 3)
BODY_HTML = f"<h1>A title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
EXPECTED_TEXT = f"A title\n{FIRST}\n{SECOND}\nEnd."
HTML_FRAGMENTS = [
    *"<>/='\" &#;x",
    "<p>",
    "</p>",
    "<article>",
    "<nav>",
    "<!--",
    "<script>",
    "<a ",
    "<h1>",
]


def pages(spark, rows):
    return documents(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )


def reference_article_text(page):
    blocks = re.split(
        "</?(?:h1|p|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                for block in blocks
            ),
        )
    )


def run_extraction(spark, html_pages, weights):
    return [
        row.text
        for row in sorted(
            extract_main_text(pages(spark, enumerate(html_pages)), weights).collect()
        )
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=15))
def test_max_subarray_matches_brute_force(scores):
    sums = (
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_default_weights_are_negative_only_for_tags(fragments):
    for token in next(iter_token_views("".join(fragments))):
        assert (Weights().of(token.features) < 0) == (token.features[0] == TAG)


def test_removes_boilerplate_across_layouts(spark, sample_dir):
    layouts = [
        f"<header>{MENU_HTML}</header><article>{BODY_HTML}</article><div><p>{CHATTER}</p></div><footer>{CHATTER}</footer>",
        f"<div class='cookie-notice'>{CHATTER}</div><main>{BODY_HTML}<section id=comments><p>{CHATTER}</section></main>",
        f"{MENU_HTML}<div class=post>{BODY_HTML}</div><div class=sidebar><p>{CHATTER}</p></div>{MENU_HTML}",
        f"<div>{generate_text(9, 4)}</div><div>{BODY_HTML}</div><div><div><p>{CHATTER}</p></div></div>",
        f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<td>{MENU_HTML}</table>",
        f"<body class=sidebar><form><nav>{MENU_HTML}</nav><div>{BODY_HTML}</div><input value='a > b'></form>",
        f"<main><article>{BODY_HTML}<article>{CHATTER}</article></article><article><a>{CHATTER}</a></article></main>",
        f"<div>{BODY_HTML}</div>{MENU_HTML}<article><a>A teaser</a></article>",
        f"""<article><header><h1>A title</h1></header><p>{FIRST}<aside>{MENU_HTML * 9}</aside><p class="ad">Buy<p>{SECOND}
        <script>if (a < b) write("</p>{CHATTER}")</script><!-- <p>{CHATTER} --><style>p {{}}</style>
        <form><label>Mail</label><button>Send</button></form><p hidden>{CHATTER}</p><p>End.</article>""",
    ]
    for weights in (Weights(), learn_weights(read_pages(spark, sample_dir))):
        assert run_extraction(spark, layouts, weights) == [EXPECTED_TEXT] * len(layouts)


def test_learned_weights_generalize_to_pages_without_article_tag(spark):
    template = (
        "<{0} class=c1>"
        + BODY_HTML
        + "</{0}><div class=c2>"
        + f"<p>{CHATTER}</p>" * 2
        + "</div>"
    )
    weights = learn_weights(
        pages(spark, enumerate([template.format("article")] * 60)), training_pages=40
    )
    assert run_extraction(spark, [template.format("div")], Weights()) == [
        f"{EXPECTED_TEXT}\n{CHATTER}\n{CHATTER}"
    ]
    assert run_extraction(spark, [template.format("div")], weights) == [EXPECTED_TEXT]


def test_decodes_entities_normalizes_whitespace_and_splits_blocks(spark):
    page = "<article><P> a\n\t<b>b</b>c&nbsp;&lt;p&gt; &#x1F600;<br>1 < 2"
    page += f"<ul><li><a>d</a><li>&#{'9' * 5000};</ul><p>cut <a hr"
    assert run_extraction(spark, [page], Weights()) == ["a bc <p> 😀\n1 < 2\nd\n�\ncut"]


def test_handles_edge_case_pages_and_empty_input(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "<div>" * 50_000 + "deep"),
        (2, "<nav>only furniture</nav>"),
        (3, "<a b='" * 50_000),
    ]
    pages_df = pages(spark, rows)
    expected = [
        (page_id, " ".join((page or "").split())) for page_id, page in EDGE_CASE_ROWS
    ]
    expected += [(1, "deep"), (2, ""), (3, "")]
    assert count_values(
        extract_main_text(pages_df, learn_weights(pages_df)), "page_id", "text"
    ) == Counter(expected)
    assert extract_main_text(
        pages(spark, []), learn_weights(pages(spark, []))
    ).isEmpty()


def test_sample_page_texts_match_reference(spark, sample_dir):
    articles = {
        page.page_id: reference_article_text(page.html)
        for page in read_pages(spark, sample_dir).collect()
    }
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in queries.page_texts(spark, sample_dir).collect()
    }
    assert actual == {page_id: (text, len(text)) for page_id, text in articles.items()}
