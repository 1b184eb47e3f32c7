"""Tests for the starter extractor, which needs no labelled pages, on handwritten and synthetic HTML."""

import pandas as pd
import pytest

from riskloom.execution import create_literal_df
from riskloom.llm import jobs
from riskloom.llm.practice_pages import generate_synthetic_pages
from tests.llm.brute_force import article_text

TITLE = "River levels fall after a wet spring"
LINES = [
    "The river has dropped by almost two metres since April, and the towpath is open again along its whole length.",
    "Boats may pass the upper lock from Monday, the harbour office said, though speed limits stay in force for now.",
    "Short one.",
    "Farmers downstream hope for a dry month, as several of the lower fields still have not been sown this year.",
]
ARTICLE_HTML = "".join(f"<p>{line}</p>" for line in LINES)
COMMENT_TEXT = "I have lived here for thirty years and never saw anything like it, and nobody listens to us locals anyway."
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{word}">{word}</a></li>'
    for word in ("Home", "News", "Sport", "About us")
)
COMMENTS_HTML = f"<div><b>reader</b><p>{COMMENT_TEXT} {COMMENT_TEXT}</p></div>" * 4

# Handwritten layouts that differ from those in the model's training data.
LAYOUTS = [
    f"""<header><h1>The Valley Post</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><div id="cookie-banner"><p>{COMMENT_TEXT}</p>
    <button>Accept</button></div><main><article><h1>{TITLE}</h1>{ARTICLE_HTML}</article><section id="comments">
    <h3>4 comments</h3>{COMMENTS_HTML}</section></main><aside><p>{COMMENT_TEXT}</p></aside><footer><p>{COMMENT_TEXT}</p></footer>""",
    f"""<div id="page"><div id="top"><ul class="menu">{NAV_LINKS_HTML}</ul></div><div class="row"><div class="col sidebar">
    <p>{COMMENT_TEXT}</p></div><div class="col"><div class="entry-content"><h1>{TITLE}</h1>{ARTICLE_HTML}</div>
    <div class="comment-list">{COMMENTS_HTML}</div></div></div><div id="footer">&copy; The Valley Post</div></div>""",
    f"""<table><tr><td><ul>{NAV_LINKS_HTML}</ul></td><td><h1>{TITLE}</h1>{"<br><br>".join(LINES)}</td></tr>
    <tr><td colspan=2>&copy; The Valley Post | <a href="/">Imprint</a></td></tr></table>""",
    f"""<div class="x1"><ul>{NAV_LINKS_HTML}</ul></div><div class="q7"><h1>{TITLE}</h1>{ARTICLE_HTML}</div>
    <div class="z3"><h3>Your say</h3>{COMMENTS_HTML}<form><textarea></textarea></form></div><div>&copy; Post</div>""",
    f"""<nav>{NAV_LINKS_HTML}</nav><article><header><h1>{TITLE}</h1></header><div class="ad-slot">{COMMENT_TEXT}</div>{ARTICLE_HTML}
    <form><label>Get our newsletter every week.</label><input></form><div class="comments">{COMMENTS_HTML}</div></article>""",
    f"""<div class="notice">{COMMENT_TEXT}</div><h1>{TITLE}</h1>{ARTICLE_HTML}<footer>The Valley Post</footer>""",
    f"""<div class="layout has-sidebar"><div role="navigation">{NAV_LINKS_HTML}</div><div role="main"><h2>{TITLE}</h2>
    {"".join(f"<div>{line}</div>" for line in LINES)}</div><div role="complementary">{COMMENT_TEXT}</div></div>""",
    f"""<div><a href="/">The Valley Post</a></div><div>{COMMENT_TEXT} <a href="/">OK</a></div><div><div><h1>{TITLE}</h1>
    <div>{ARTICLE_HTML}</div></div><div><h4>Most read</h4><ul>{NAV_LINKS_HTML}</ul></div></div><div><p>{COMMENT_TEXT}</p></div>""",
]

# Markup inserted into an article, mapped to the expected extracted lines.
INSERTIONS = {
    '<p>The lock opens <span class="ad">BUY NOW</span> at six.</p>': [
        "The lock opens at six."
    ],
    '<p>It opens at six<span class="ad"><span>BUY</span> NOW</span>, or so.</p>': [
        "It opens at six, or so."
    ],
    '<ins class="adsbygoogle">Cheap flights to anywhere, today only.</ins>': [],
    "<p>Nobody sees <span hidden>this secret</span> anything.</p>": [
        "Nobody sees anything."
    ],
    '<p>Says <span class="author">Kim</span>, on <i class="date">Monday</i>.</p>': [
        "Says Kim, on Monday."
    ],
    '<p>Unclosed <span class="ad">BUY<p>Next paragraph.</p>': [
        "Unclosed",
        "Next paragraph.",
    ],
    '<h2 id="legal-background">Legal background</h2>': ["Legal background"],
    '<h2><a href="#floods">Earlier floods</a></h2>': ["Earlier floods"],
    '<p><a href="/report">The full report of the harbour office</a></p>': [
        "The full report of the harbour office"
    ],
    f'<section id="search"><h2>The search</h2><p>{COMMENT_TEXT}</p></section>': [
        "The search",
        COMMENT_TEXT,
    ],
    '<section id="search"><h2>Search</h2><label>Find a story</label><input><button>Go</button></section>': [],
    "<p>Real <x-term>term</x-term> goes on here.</p>": ["Real term goes on here."],
    "<p>The tow</blink>path is dry.</p>": ["The towpath is dry."],
    "<amp-ad>Cheap flights to anywhere, today only.</amp-ad>": [],
}


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))

    def extract_texts(pages: list[str]) -> list[str]:
        data_dir = tmp_path_factory.mktemp("pages")
        rows = [(page_id, None, page) for page_id, page in enumerate(pages)]
        create_literal_df(
            spark, rows, "page_id long, url string, html string"
        ).write.parquet(f"{data_dir}/pages.parquet")
        return [
            row.text
            for row in sorted(
                jobs.main_text(spark, str(data_dir), model_dir=model_dir).collect()
            )
        ]

    return extract_texts


def test_extracts_articles_from_unseen_layouts(extract):
    pages = [
        f"<html><head><title>Post</title></head><body>{body}</body></html>"
        for body in LAYOUTS
    ]
    assert extract(pages) == ["\n".join([TITLE, *LINES])] * len(LAYOUTS)


@pytest.mark.parametrize(
    "frame",
    [
        "{}",
        f"<html><body><nav>{NAV_LINKS_HTML}</nav>{{}}<footer>Post</footer></body></html>",
    ],
)
@pytest.mark.parametrize("place", [1, 4])
def test_handles_markup_within_article(extract, frame, place):
    before, after = (
        "".join(f"<p>{line}</p>" for line in lines)
        for lines in (LINES[:place], LINES[place:])
    )
    pages = [
        frame.format(f"<article><h1>{TITLE}</h1>{before}{markup}{after}</article>")
        for markup in INSERTIONS
    ]
    expected = [
        [TITLE, *LINES[:place], *lines, *LINES[place:]] for lines in INSERTIONS.values()
    ]
    assert [text.split("\n") for text in extract(pages)] == expected


def test_plain_text_pages_are_extracted_in_full(extract):
    assert extract([COMMENT_TEXT, f"<p>{COMMENT_TEXT}</p>", " Two\nwords "]) == [
        COMMENT_TEXT,
        COMMENT_TEXT,
        "Two words",
    ]


def test_sample_page_extraction_matches_reference(extract, medium_tables):
    pages = list(pd.read_parquet(f"{medium_tables}/pages.parquet").html)
    assert extract(pages) == list(map(article_text, pages))


def test_saved_model_accuracy_on_held_out_layouts(spark, extract, monkeypatch):
    extract([])
    monkeypatch.setattr(jobs, "starter_extractor", pytest.fail)
    pages = generate_synthetic_pages(spark, range(5_000, 5_400)).toPandas()
    assert (pages.text == extract(list(pages.html))).mean() > 0.9
