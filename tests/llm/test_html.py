import html
import random
import re
from itertools import product

from shopsignal.llm import queries
from shopsignal.llm.html_blocks import extract_blocks
from shopsignal.llm.html_extraction import extract_main_text
from shopsignal.llm.min_cut import min_cut_source_side
from tests.llm.corpora import prose, read_sample_table, add_conflicting_columns
from tests.support import assert_same_rows, create_df

A, B, C = (prose(seed, 40) for seed in range(3))
MENU = "".join(f'<li><a href="/{number}">Page {number}</a>' for number in range(6))

PAGES = [
    (None, ""),
    ("", ""),
    (f"<nav><ul>{MENU}</ul></nav><footer>{A}</footer>", ""),
    (f"{A} 1 < 2", f"{A} 1 < 2"),
    (
        f"""<body class="has-sidebar"><header><h1>Site</h1></header><div id="cookieBar">{C}</div>
        <main><article><header><h1>Title</h1><p class="byline">By Kim</p></header>
        <p>{A}</p><p>Yes.</p><div class="ad-slot">{C}</div><p>{B}<span hidden>x</span></p>
        <section id="comments"><article><p>{C}</p></article></section></article>
        <aside>{C}</aside><form><p>{C}</p><button>Send</button></form></main>""",
        f"Title\n{A}\nYes.\n{B}",
    ),
    (
        f"""<div><ul>{MENU}</ul></div><div><h1>Title</h1><p>{A}<p>No.<p>{B}</div>
        <div>© Example. All rights reserved.</div>""",
        f"Title\n{A}\nNo.\n{B}",
    ),
    (
        f"<table><tr><td><ul>{MENU}</ul><td>{A}<br><br>{B}<tr><td>Contact</table>",
        f"{A}\n{B}",
    ),
    (f"<form><nav>{MENU}</nav><h1>Title</h1><p>{A}</p></form>", f"Title\n{A}"),
    (
        """<ARTICLE><P title="a > b">caf&eacute; &#x26;amp;\n\t<b>bo</b>ld&nbsp;<!-- <p>no -->
        <script>let p = "</p>";</script><a href=/x>link</a> &#0000065;<style>p{}</STYLE>""",
        "café &amp; bold link A",
    ),
    ("<article>" + f"<p>{A}" * 20_000, "\n".join([A] * 20_000)),
]
SCHEMA = "page_id bigint, url string, html string"


def test_extracts_main_text_from_layouts_and_edge_cases(spark):
    ids = [None, 1, 1, *range(3, len(PAGES))]
    pages = create_df(
        spark, [(n, None, page) for n, (page, _) in zip(ids, PAGES)], SCHEMA
    )
    expected = [(n, None, text) for n, (_, text) in zip(ids, PAGES)]
    assert_same_rows(extract_main_text(add_conflicting_columns(pages)), expected)
    assert extract_main_text(create_df(spark, [], SCHEMA)).collect() == []


def test_extracts_articles_from_sample_pages(spark, shop_dir):
    expected = []
    for page in read_sample_table(shop_dir, "pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, shop_dir), expected)


def test_parses_pathological_markup_in_linear_time():
    for fragment in (
        "<div>",
        "</p>",
        "<a ",
        '<a b="',
        "<!--",
        "<",
        "<script>",
        "<b><li>",
        "<p><b>",
    ):
        extract_blocks(fragment * 50_000)
    assert extract_blocks("&#" + "9" * 5000)[0].text == "�"


def test_min_cut_matches_brute_force():
    rng = random.Random(0)
    for _ in range(200):
        gains = [rng.randint(-9, 9) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 6)) for _ in range(10)]

        def score_labels(labels):
            cut_weight = sum(weight for a, b, weight in edges if labels[a] != labels[b])
            return sum(
                gain for gain, selected in zip(gains, labels) if selected
            ) - cut_weight, -sum(labels)

        assert tuple(min_cut_source_side(gains, edges)) == max(
            product([False, True], repeat=7), key=score_labels
        )
