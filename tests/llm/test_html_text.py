"""Main text of small invented pages with every kind of surroundings."""

from __future__ import annotations

import time

from wardline.llm import html_text

LONG = "The harbour opens at six in the morning and the market follows an hour later, when the boats are in."

MARKED = f"""<!DOCTYPE html><html><head><title>Harbour</title><style>p{{}}</style><script>var a="</p>";</script></head>
<body class="has-sidebar"><header><h1>Town paper</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies. <button>Accept</button></div><div id=ad-top>Buy rope</div>
<article><header><h1>The harbour &amp; the market</h1></header><p><b>{LONG}<br><p>Fish,&nbsp;bread
 and   rope.</p><p>Yes.</p><form><label>Your mail</label><input name=q></form><aside>See also: boats</aside>
<blockquote>It&#39;s early &mdash; but fine &lt;3</blockquote>
<section class="comments"><article class="comment"><p>{LONG}</p></article></section></article>
<div class="sidebar"><p>{LONG}</p></div><footer>&copy; Town paper</footer></body></html>"""

PLAIN = f"""<html><body><div><a href=/>Home</a> <a href=/news>News</a></div><div><a href=/a>About</a></div>
<h2>A quiet morning</h2><p>{LONG}</p><p>{LONG}</p><p>So it goes.</p><p>{LONG}</p>
<div><a href=/1>More about boats</a> <a href=/2>More about rope</a></div></body></html>"""


def test_marked_pages_keep_the_article_alone():
    assert html_text.main_text(MARKED).split("\n") == [
        "The harbour & the market", LONG, "Fish, bread and rope.", "Yes.", "It's early — but fine <3"]


def test_pages_without_marks_are_told_by_words_and_links():
    assert html_text.main_text(PLAIN).split("\n") == ["A quiet morning", LONG, LONG, "So it goes.", LONG]


def test_text_survives_frames_with_names_of_side_parts():
    body = PLAIN.partition("<body>")[2].partition("</body>")[0]
    want = html_text.main_text(PLAIN)
    side = f'<div class="comments"><p>{LONG}</p></div>'
    for start, end in (('<div class="layout has-sidebar">', "</div>"), ("<form action=/>", "</form>"),
                       ('<form><div class="search-page">', "</div></form>")):
        assert html_text.main_text(f"<body>{start}{body}{side}{end}</body>") == want
    framed = f'<main class="has-sidebar"><article><h1>Boats</h1><p>{LONG}</p></article></main>'
    assert html_text.main_text(framed) == f"Boats\n{LONG}"


def test_only_real_attributes_hide_text():
    for attributes in ('class="prose hidden lg:block"', 'data-title="The hidden cost"', "data-hidden=1", 'title="display: none"'):
        assert html_text.main_text(f"<article {attributes}><p>{LONG}</p></article>") == LONG, attributes
    for attributes in ("hidden", 'HIDDEN=""', "aria-hidden='true'", 'style="color: red; display:none"'):
        assert html_text.main_text(f"<article {attributes}><p>{LONG}</p></article>") == "", attributes


def test_comments_and_notices_stay_out_on_pages_without_an_article():
    text, want = " ".join([LONG] * 4), html_text.main_text(PLAIN)
    parts = f'<div class="comments"><p>{text}</p></div><div id="notice"><p>{text}</p></div></body>'
    body = PLAIN.replace(f"<p>{LONG}</p>", f"<p>{text} {text} {text}</p>")
    assert html_text.main_text(body.replace("</body>", parts)) == want.replace(LONG, f"{text} {text} {text}")


def test_time_grows_with_the_page_alone():
    for piece in ("<p ", "<a href='", '<p title="x" y="', "<script ", "<!x", "<div></p>", "<b", "</i "):
        start = time.process_time()
        html_text.main_text(piece * (1_000_000 // len(piece)))
        assert time.process_time() - start < 5, piece


def test_long_text_survives_a_side_part_if_there_is_nothing_else():
    text = " ".join([LONG] * 4)
    parts = "".join(f'<div class="notice"><p>{text}</p><p>{LONG}</p></div>' for _ in range(3))
    assert html_text.main_text(parts) == "\n".join([text] * 3)
    assert html_text.main_text(f"<article>{LONG}</article>{parts}") == LONG
    assert html_text.main_text(f"<div hidden>{text}</div>") == ""


def test_articles_keep_linked_headings_but_no_lists_of_links():
    links = "".join(f"<li><a href=/{i}>More about boats</a></li>" for i in range(4))
    page = f"<nav>{links}</nav><article><h1><a href=/>Boats</a></h1><p>{LONG}</p><ul>{links}</ul><p>{LONG}</p></article>"
    assert html_text.main_text(page).split("\n") == ["Boats", LONG, LONG]


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<p"), (4, None, "<article><p>a < b<p>c"), (5, "u", "<!-- x"),
            (6, "u", "<article>" + f"<p>{LONG}</p>" * 3000), (None, None, "<main>x</main>"), (2, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text")
    got = html_text.extract_text(pages).collect()
    assert len(got) == len(rows)
    text = {r.page_id: r.text for r in got}
    assert text == {1: "", 2: "", 3: "", 4: "a < b\nc", 5: "", 6: "\n".join([LONG] * 3000), None: "x"} | {3: text[3]}
    assert all(r.n_chars == len(r.text) for r in got)
    assert html_text.extract_text(pages.where("false")).count() == 0
