import html
import os
import re

from matchmart.llm.main_text import extracted, main_text


def test_parts_that_are_not_the_article_go():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h2>Site name</h2></header>
      <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies on the site, for you and us.</div>
      <article><header><h1>A &lt;Title&gt;</h1></header><p>This is the first
      paragraph of the <a href="x">article</a>, and it has some length to it.<br>More &amp; more.</p><p>Short.</p>
      <aside>An aside that is on the side of the text and not in it</aside>
      <script>var t = "</p><p>not text";</script><!-- <p>gone</p> --><p>1 &lt; 2 < 3</p>
      <section id="userComments"><p>I do not agree with any of this, and it is the best that I can say.</p></section></article>
      <div><a href="1">More from the site and all of the others that we have</a></div>
      <form><p>Sign up for it</p></form><footer>the end of the page</footer></body></html>"""
    assert main_text(page).split("\n\n") == [
        "A <Title>", "This is the first paragraph of the article, and it has some length to it. More & more.", "Short.",
        "1 < 2 < 3"]


def test_short_blocks_follow_their_neighbours_without_an_article():
    text = "It is the story of a man who was in the town, and of the people that he met there."
    links = "".join(f'<div><a href="{i}">the link to the page number {i} of the list of all pages</a></div>' for i in range(3))
    assert main_text(f"<body><p>Title</p><p>{text}</p><p>Yes.</p><p>{text}</p></body>") == "\n\n".join(
        ["Title", text, "Yes.", text])
    assert main_text(f"<body>{links}<p>Yes.</p>{links}</body>") == ""


TEXT = "It is the story of a man who was in the town, and of the people that he met there."


def test_parts_end_without_a_tag_of_their_own():
    rest = f"<p>{TEXT}</p><p>{TEXT}</p>"
    text = f"{TEXT}\n\n{TEXT}"
    assert main_text(f"<html><head><meta charset=utf-8><title>Name of the page</title><body>{rest}</html>") == text
    assert main_text(f"<title>Name of the page</title>{rest}") == text
    assert main_text(f"<body><ul><li class='share'>Tell it to all of your friends</ul>{rest}</body>") == text
    assert main_text(f"<body><p class='notice'>We use cookies on the site, for you and for us and for all.{rest}</body>") == text
    assert main_text(f"<body><div><span class='share'>Tell it to all of your friends</div>{rest}</body>") == text


def test_frames_around_the_text_stay():
    rest = f"<p>{TEXT} <b>And</b> so on.</p><p>{TEXT}</p><p>{TEXT}</p>"
    text = f"{TEXT} And so on.\n\n{TEXT}\n\n{TEXT}"
    side = f"<div class='sidebar'><p>{TEXT}</p></div>"
    assert main_text(f"<body><div class='content has-sidebar'><p>{TEXT}</p></div></body>") == TEXT
    assert main_text(f"<body><div class='sidebar-layout'>{rest}{side}</div></body>") == text
    assert main_text(f"<body><form id='search'><article>{rest}</article>{side}</form></body>") == text
    assert main_text(f"<body><div>{rest}</div><div id='comments'>{f'<article class=comment><p>{TEXT}</p></article>' * 9}</div>") == text


def test_long_blocks_are_text_in_other_languages():
    links = "".join(f'<div><a href="{i}">odkaz na stronę numer {i} z listy wszystkich stron serwisu</a></div>' for i in range(3))
    for text in ("Wczoraj wieczorem mieszkańcy miasta spotkali się przed ratuszem, żeby porozmawiać o nowym moście.",
                 "昨日の夕方、町の住民は新しい橋について話し合うために市役所の前に集まりました。"):
        assert main_text(f"<body>{links}<p>{text}</p>{links}</body>") == text


def test_odd_pages(spark):
    pages = [None, "", "plain", "<p", "<p class='a>unclosed <b>quote", "<div class=ad>x" * 2000, "<article><p>" + "a & b " * 90_000]
    df = spark.createDataFrame([(i, None, p, "t") for i, p in enumerate(pages)], "page_id long, url string, html string, text string")
    rows = {r.page_id: (r.text, r.n_chars) for r in extracted(df).collect()}
    assert len(rows) == len(pages) and rows[0] == rows[1] == ("", 0)
    assert rows[6] == (("a & b " * 90_000).strip(), 539_999)
    assert extracted(df.limit(0)).count() == 0


def test_given_pages_keep_their_whole_article(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    found = {r.page_id: r.text for r in extracted(pages).collect()}
    for row in pages.collect():
        article = re.search("<article>(.*?)(?:</article>|$)", row.html, re.S)[1]
        parts = [" ".join(html.unescape(re.sub("<[^>]*>", " ", p)).split()) for p in re.split("</?(?:p|h1)>", article)]
        assert found[row.page_id] == "\n\n".join(p for p in parts if p)
