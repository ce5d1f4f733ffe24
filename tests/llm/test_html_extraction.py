"""Test main text extraction on synthetic pages whose layouts are not in the training data."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from curbside.errors import CurbsideError
from curbside.execution import create_local_dataframe
from curbside.llm.html_blocks import extract_text_blocks
from curbside.llm.html_extraction import (
    extract_main_text,
    load_labelled_blocks,
    train_block_tree,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_prose

ONE, TWO, THREE, OTHER = (generate_prose(seed, 45, 45) for seed in range(4))
MENU = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a><li><a href=/c>Contact</a></ul>"

LAYOUTS = {
    "semantic": (
        f"""<!DOCTYPE html><title>A <b> title</title><style>p {{}}</style><script>s = "</p><p>no";</script>
        <header><h1>Site</h1><nav>{MENU}</nav></header><div class="cookie-notice">{OTHER}</div>
        <article><h1>Head &amp; line</h1><p><b>{ONE}<br><p>Yes.<div class=ad>{OTHER}</div><!-- <p>no -->
        <p>{TWO}<form><p>{OTHER}</form></article><aside><article><p>{OTHER}</article></aside>
        <section id="comments"><article><p>{OTHER}</p></article></section><footer>&copy; {OTHER}""",
        ["Head & line", ONE, "Yes.", TWO],
    ),
    "classes": (
        f"""<body class="with-sidebar menu-open"><div id="topBar">{MENU}</div><div class="post has-comments">
        <h2>Title</h2><p>{ONE}</p><ul><li>first<li>second</ul><p>{TWO} <span class="ad">Buy now</span></p>
        <div class="shareButtons">Share this</div></div><div class="sidebar">{OTHER}</div><div>{OTHER}</div>""",
        ["Title", ONE, "first", "second", TWO],
    ),
    "wrapped in a form": (
        f"<form><nav>{MENU}</nav><main><article><header><h1>Title</h1><p>By someone</header><p>{ONE}</main></form>",
        ["Title", ONE],
    ),
    "no hints": (
        f"""<table><tr><td>{MENU}<td><h1>A plain old title</h1><p>{ONE}<p>A short line.<p>{TWO}<p>{THREE}</table>
        <div><a href=/1>Another story worth reading</a></div><div><a href=/p>Privacy</a> | <a href=/t>Terms</a></div>
        <div>Copyright 2025 by nobody</div>""",
        ["A plain old title", ONE, "A short line.", TWO, THREE],
    ),
    "links in the text": (
        f"<nav>{MENU}</nav><article><p>See <a href=/x>this earlier report</a> too.<p>{ONE}<p hidden>no</article>",
        ["See this earlier report too.", ONE],
    ),
    "teasers marked as articles": (
        f"<main><p>{ONE}<p>{TWO}</main><article><h3><a href=/x>Read this next</a></h3><p>A short teaser.</article>",
        [ONE, TWO],
    ),
    "only furniture": (f"<nav>{MENU}</nav><footer><p>{OTHER}</footer>", []),
    "only text": (ONE, [ONE]),
    "only comments": (
        f"<header><h1>Site</h1><p>{ONE}</header><div id=comments><article><p>{OTHER}</article>",
        [],
    ),
    "a section on comments": (
        f"<article><h1>Comments</h1><p>{ONE}<h2>Comments in code</h2><p class=commentary>{TWO}</article>",
        ["Comments", ONE, "Comments in code", TWO],
    ),
    "related stories in mid-text": (
        f"<article><p>{ONE}<h2>Related stories</h2><h3>Other</h3><p>{OTHER}<h2>Next part</h2><p>{TWO}</article>",
        [ONE, "Next part", TWO],
    ),
    "a short story beside a titled box": (
        f"<article><h1>Title</h1><p>Yes.</article><div class=widget><h1>About</h1><p>{OTHER}</div>",
        ["Title", "Yes."],
    ),
}

TITLE = "<h1>The whole title</h1>"
BODY = f"<p>{ONE}</p><p>A short one.</p><h2>Part two</h2><p>{TWO}</p>"
STORY = TITLE + BODY
NAV = f"<nav>{MENU}</nav>"
NOISE = f"<p>{OTHER}</p>"

BOILERPLATE_CASES = {
    "a form around the page": f"<form>{NAV}<div>{STORY}</div><footer>{NOISE}</footer></form>",
    "a wrapper named for its sidebar": f"<div class=sidebar-left><article>{STORY}</article><aside>{NOISE}</div>",
    "an article named for its comments": f'{NAV}<article class="post comments-open">{STORY}</article>',
    "an article named for its header": f'{NAV}<article class="post big-header">{STORY}</article>',
    "a story in a widget": f"<div class=widget><div class=post-body>{STORY}</div></div><div class=widget>{NOISE}</div>",
    "an unclosed menu": f"<nav>{MENU}<article>{STORY}</article><footer>{NOISE}",
    "an unclosed advert": f"<div class=ad>Buy now<article>{STORY}</article>",
    "comments as inner articles": f"<article>{STORY}<section><article>{NOISE}</article></section></article>",
    "comments under a heading": f"<div>{MENU}</div><div>{STORY}</div><div><h3>2 Comments</h3>{NOISE * 2}</div>",
    "names run together": f"<div id=cookiebar>{NOISE}</div><div>{STORY}</div><ol class=commentlist><li>{NOISE}</ol>",
    "a header by class": f"{NAV}<article><div class=entry-header>{TITLE}<p>By someone</div>{BODY}</article>",
    "a header in the main part": f"{NAV}<main><header>{TITLE}</header>{BODY}</main>",
    "a title that links to itself": f"{NAV}<article><h1><a href=/self>The whole title</a></h1>{BODY}</article>",
    "a title above the article": f"{NAV}<main>{TITLE}<article>{BODY}</article></main>",
    "hidden in other ways": f'<article>{STORY}<div aria-hidden="true">{NOISE}</div><p style="DISPLAY:NONE">no',
    "a labelled advert": f'<article>{STORY}<div aria-label="Advertisement">{NOISE}</div></article>',
    "a teaser after the story": f"<article>{STORY}</article><article><h3><a href=/x>More</a></h3>{NOISE}</article>",
    "links after the story": f"<article>{STORY}<li><a href=/1>Read this other story</a><li><a href=/2>And this one</a>",
}
LAYOUTS |= {
    name: (html, ["The whole title", ONE, "A short one.", "Part two", TWO])
    for name, html in BOILERPLATE_CASES.items()
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = create_local_dataframe(
        spark,
        [(name, html) for name, (html, _) in LAYOUTS.items()],
        "page_id string, html string",
    )
    return dict(extract_main_text(pages_df).collect())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(extracted, layout):
    assert extracted[layout] == "\n\n".join(LAYOUTS[layout][1])


def test_extracts_article_element_regardless_of_content_and_boilerplate_length(spark):
    rng = random.Random(3)
    pages, expected = [], []
    for page_id in range(300):
        fragments, texts = [], []
        for _ in range(rng.randint(1, 8)):
            tag = rng.choice(["p", "p", "h2"])
            text = " ".join(["word"] * rng.choice([1, 2, 3, 5, 9, 14, 30, 200]))
            noise = rng.choice(["{}", "<a href=/x>{}</a>", "<h3>{}</h3>"]).format(
                "noise " * rng.choice([1, 4, 60])
            )
            fragments += [
                rng.choice(["", f"<aside>{noise}</aside>"]),
                f"<{tag}>{text}</{tag}>",
            ]
            texts.append(text)
        pages.append(
            (
                page_id,
                f"{rng.choice(['', NAV, MENU])}<article>{''.join(fragments)}</article>{MENU}",
            )
        )
        expected.append((page_id, "\n\n".join(texts)))
    assert_same_rows(
        extract_main_text(
            create_local_dataframe(spark, pages, "page_id int, html string")
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p> a\n\t b&nbsp;c </p><p> </p>d<br>e<HR>f", ["a b c", "d e", "f"]),
        (
            "in<i>li</i>ne &lt;p&gt; &amp;amp; &#x1F600;&#233; &am",
            ["inline <p> &amp; 😀é &am"],
        ),
        ('<p title="a > b">1 < 2 <3</p>', ["1 < 2 <3"]),
        ("<b><p>mis</b>nested</p></div>", ["misnested"]),
        (
            "a<svg/><svg><text>no</text></svg><select><option>no</select>b<!-- never closed <p>no",
            ["ab"],
        ),
        ("a<SCRIPT>never closed <p>no", ["a"]),
        ("&#" + "9" * 5_000 + ";&#" + "0" * 5_000 + "65;", ["�A"]),
    ],
)
def test_extracts_blocks_from_edge_case_markup(html, texts):
    assert [block.text for block in extract_text_blocks(html)] == texts


FRAGMENTS = [
    *"<>/!-=\"'&# a[?",
    "<p>",
    "</p>",
    "<a href>",
    "</a>",
    "<li>",
    "<nav>",
    "</nav>",
    "script",
]


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_block_whitespace_for_arbitrary_markup(fragments):
    for block in extract_text_blocks("".join(fragments)):
        assert (
            block.text == " ".join(block.text.split())
            and 0 <= block.link_words <= block.words
        )


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "</b>", "<", "<a ", '<a b="', "<!--", "&", "<p><i>"]
)
def test_parses_very_long_malformed_pages(unit):
    assert extract_text_blocks("<p>start</p>" + unit * 50_000)[0].text == "start"


def test_training_labels_determine_extracted_text(spark):
    headings_model = train_block_tree(
        load_labelled_blocks(spark).withColumn("content", col("heading"))
    )
    pages_df = create_local_dataframe(
        spark, [(1, LAYOUTS["semantic"][0])], "page_id int, html string"
    )
    assert (
        extract_main_text(pages_df, headings_model).first().text
        == "Site\n\nHead & line"
    )
    with pytest.raises(CurbsideError):
        train_block_tree(load_labelled_blocks(spark).limit(0))
