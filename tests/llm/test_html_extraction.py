"""Test that HTML extraction returns the full article without boilerplate, using synthetic pages."""

import html
import re

from quotemill.llm import queries
from quotemill.llm.corpus import SCHEMAS, read_corpus_table
from quotemill.llm.html_extraction import extract_main_text
from quotemill.operators.reshape import create_local_dataframe
from tests.llm.prose import collect_by_id, sentence
from tests.support import assert_same_rows, get_sample_dataset_path

ONE = sentence(1, 30)
TWO = sentence(2, 25)
TALK = sentence(3, 200)
BODY = f"<p>{ONE}</p><p>{TWO}</p>"
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(9))
POST = f"<b>A reader, 3 May</b><p>{TALK}</p>"
TITLE = "<h1>Title</h1>"

LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>x</nav><article>{BODY}</article><footer>{TALK}</footer>",
    f'<div id="sideBar"><p>{TALK}</div><div class="x1">{BODY}</div><div class="cookie-bar">x</div>',
    f'<main><article>{BODY}</article><section id="comments"><article>{TALK}</article></section>',
    f'<article><p>{ONE}<div class="ad-slot">x</div><aside>x</aside><form>x</form><p>{TWO}',
    f'<body class="has-sidebar"><form><div class="content">{BODY}</div><input></form>',
    f'<div class="layout sidebar-left"><main>{BODY}</main><div>x</div></div>',
    f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<td>Small print</table>",
    f"<div><ul>{LINKS}</ul></div><div>{BODY}<ul>{LINKS}</ul></div><div>Small print</div>",
    f'<div class="part">{ONE}</div><div class="promo">{TALK}</div><div class="part">{TWO}</div>',
    f'<div class="col-3">Teaser</div><div class="col-9">{BODY}</div><div class="col-2">x</div>',
    f"<article><section>{ONE}</section><section><div>{TWO}</div></section></article>",
    f'<title>x</title><style>p {{}}</style>{ONE}<script>"</p><p>x"</script><!-- <p>x --><br>{TWO}',
    f'<p>{ONE}<span hidden>x</span><button>x</button><p style="display: none">x<p>{TWO}',
    f"<ARTICLE><b><P>{ONE}</b></span></div><P><a href=/>{TWO}</ARTICLE>",
    "<div>" * 20_000 + BODY,
    f'<article class="post comments-open">{BODY}</article><div>Small print of the site</div>',
    f"<article>{BODY}<div class=commentlist>{TALK}</div><p class=adbox>x<div id=sitefooter>x",
    f"<div>{BODY}<div class=q><h3>12 Comments</h3>{POST}</div></div>",
    f"<div>{BODY}</div>" + f"<div><ul>{LINKS}" * 2_000,
]
HEADED_LAYOUTS = [
    f"<div class=post><header>{TITLE}By someone</header>{BODY}</div>",
    f"<main><header><hgroup>{TITLE}</hgroup><nav><h1>Menu</h1></nav></header>{BODY}</main>",
    f"<article><div class=entry-header>{TITLE}By someone</div><div class=entry-content>{BODY}",
    f"<body class=single-post><header><h1>Site</h1></header><div>{TITLE}{BODY}</div>",
    f"<article>{TITLE}{BODY}<section><article>{TALK}</article></section></article>",
    f"<div class=k>{TITLE}{BODY}</div><div class=q>" + f"<div class=z>{POST}</div>" * 8,
    f"<div class=k>{TITLE}{BODY}</div><ol>" + f"<li>{POST}" * 8,
]


def create_page_df(spark, rows):
    return create_local_dataframe(spark, rows, SCHEMAS["pages"]).repartition(3)


def render_page(page_number: int, article: str, teasers: str) -> str:
    return (
        f'<body class="page-{page_number}"><div class="box{page_number} left">{article}</div>'
        f'<div class="right">{teasers}</div>'
    )


def test_extracts_only_article_text_from_each_layout(spark):
    pages = create_page_df(
        spark, [(page_id, None, page) for page_id, page in enumerate(LAYOUTS)]
    )
    actual = collect_by_id(extract_main_text(pages), "page_id")
    mismatches = {
        n: row["text"] for n, row in actual.items() if row["text"] != f"{ONE}\n{TWO}"
    }
    assert not mismatches


def test_keeps_headline_and_removes_comments_regardless_of_class_name(spark):
    pages = create_page_df(
        spark, [(page_id, None, page) for page_id, page in enumerate(HEADED_LAYOUTS)]
    )
    actual = collect_by_id(extract_main_text(pages), "page_id")
    mismatches = {
        n: row["text"]
        for n, row in actual.items()
        if row["text"] != f"Title\n{ONE}\n{TWO}"
    }
    assert not mismatches


def test_keeps_article_sections_that_resemble_comments(spark):
    dialogue = f"<div><b>Host</b><p>{ONE}</div><div><b>Guest</b><p>{TWO}</div>"
    cases = {
        f"<div>{TITLE}<p>{ONE}<div>{dialogue}": [
            "Title",
            ONE,
            "Host",
            ONE,
            "Guest",
            TWO,
        ],
        f"<div><h1>Comments</h1>{BODY}": ["Comments", ONE, TWO],
        f"<div><p>{ONE}<h2>Comments</h2><p>{TWO}": [ONE, "Comments", TWO],
        f"<article>{TITLE}<article>{BODY}": ["Title", ONE, TWO],
    }
    extracted = extract_main_text(
        create_page_df(spark, [(None, None, page) for page in cases])
    )
    assert_same_rows(
        extracted.select("text"), [("\n".join(blocks),) for blocks in cases.values()]
    )


def test_handles_entities_whitespace_and_missing_html(spark):
    cases = {
        "<p>a&amp;amp;b &eacute;&#x1F600;&#65;": "a&amp;b é😀A",
        "<p> a\n\t<i>b</i>c&nbsp; </p><p> </p><li>d<h2 class=sub-header>e": "a bc\nd\ne",
        "<article><h1>Title</h1><div class=text>a &lt; b < c": "Title\na < b < c",
        "<article><header><h1>Title</h1>By someone</header>Text": "Title\nText",
        f"<div><div><h1>Title</h1>{ONE}</div><div><div>{ONE}</div><div>{TWO}": f"Title\n{ONE}",
        f"<p>&#{'9' * 5_000};": "\ufffd",
        "<![bogus]><p>kept</p><a href='open": "kept",
        "<nav>Home</nav><article></article><footer>End</footer>": "",
        "": "",
        None: "",
    }
    rows = [(None, "not a url", page) for page in cases] * 2
    expected = [(None, "not a url", text, len(text)) for text in cases.values()] * 2
    extracted = extract_main_text(create_page_df(spark, rows))
    assert_same_rows(extracted.select("page_id", "url", "text", "n_chars"), expected)


def test_host_consensus_selects_short_article_over_longer_sidebar(split_spark):
    short_page = render_page(99, "Brief news.", ONE)
    rows = [
        (n, f"https://a.example/{n}", render_page(n, sentence(n, 90), ONE))
        for n in range(6)
    ]
    rows += [(10 + n, "http://user@A.example:80/brief", short_page) for n in range(9)]
    rows += [
        (20, "https://b.example/brief", short_page),
        (21, "https://a.example/", f"<main>{TWO}"),
    ]
    actual = collect_by_id(
        extract_main_text(create_page_df(split_spark, rows)), "page_id"
    )
    assert (actual[10]["text"], actual[10]["by_consensus"]) == ("Brief news.", True)
    assert (actual[20]["text"], actual[20]["by_consensus"]) == (ONE, False)
    assert (actual[21]["text"], actual[21]["by_consensus"]) == (TWO, False)


def test_host_consensus_does_not_select_repeated_boilerplate(split_spark):
    articles = {n: sentence(n, 90 if n < 3 else 5) for n in range(40)}
    rows = [
        (n, f"https://a.example/{n}", render_page(n, text, ONE))
        for n, text in articles.items()
    ]
    extracted = extract_main_text(create_page_df(split_spark, rows))
    assert_same_rows(extracted.select("page_id", "text"), list(articles.items()))


def test_extracts_article_element_blocks_from_sample_pages(spark):
    dataset = get_sample_dataset_path("sf0.01")
    actual = collect_by_id(queries.html_extraction(spark, dataset), "page_id")
    for page_id, page in collect_by_id(
        read_corpus_table(spark, dataset, "pages"), "page_id"
    ).items():
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert actual[page_id]["text"] == "\n".join(filter(None, blocks))
