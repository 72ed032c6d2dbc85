"""Main text of pages written for the test, and of the stored ones."""

import re
from html import unescape

from accesslens.llm.page_text import extract_text, page_texts

SCHEMA = "page_id bigint, url string, html string, text string"
# A made-up page with everything that is no main text.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
<header><h1>Site</h1></header><div class="top-nav"><a href="/">Home</a></div><!-- <p>old</p> -->
<div class="cookie-notice">We use cookies</div><{tag}><h2>Head{n} &amp; tail</h2><p>One  <b>bold</b>word
line<br>two &eacute;</p><script>var t="</p>";</script><div class="ad">Buy</div><ul><li>first<li>second</ul>
<p data-x="a>b">Last &lt;p&gt; of a long and quiet paragraph.</p></{end}><section id="comments"><p>Nice post, really very nice!</p></section>
<aside><p>{side}</p></aside><form><p>Sign up</p><input></form><footer>&copy; me</footer></body></html>"""
TEXT = "Head{n} & tail\n\nOne boldword line two é\n\nfirst\n\nsecond\n\nLast <p> of a long and quiet paragraph."


def texts(spark, rows):
    table = spark.createDataFrame([(at, url, html, "kept") for at, (url, html) in enumerate(rows)], SCHEMA)
    return [r.text for r in extract_text(table).orderBy("page_id").collect()]


def test_main_text_of_articles_and_plain_containers(spark):
    for tag in ("article", 'div class="story n12"', "main"):
        pages = [PAGE.format(tag=tag, end=tag.split()[0], n=n, side="long " * 300) for n in range(3)]
        assert texts(spark, [("http://a.com/1", page) for page in pages]) == [TEXT.format(n=n) for n in range(3)]


def test_host_path_helps_a_page_that_would_choose_wrongly(spark):
    page = '<body><div class="text"><p>{}</p></div><div class="other"><p>{}</p></div></body>'
    rows = [("http://a.com/", page.format("main words " * 20, "x"))] * 5 + [("http://a.com/", page.format("short", "y " * 200))]
    assert texts(spark, rows)[-1] == "short"


def test_articles_keep_their_text(spark):
    """Pages made up for the test whose names or elements look like something beside the text."""
    words = "Many quiet words of an article. " * 5
    body = f"<h1>Head</h1><p>{words}</p>"
    text = f"Head\n\n{words.strip()}"
    cases = {
        f'<div class="has-sidebar"><div class="no-sidebar wide"><article>{body}</article></div></div>': text,
        f'<div class="page-with-menu sidebar">{body}</div><div>x</div>': text,
        f'<div class="sidebar"><article>{body}</article></div><div class="sidebar"><p>links</p></div>': text,
        f'<article><header class="entry-header"><h1>Head</h1></header><p>{words}</p></article>': text,
        f'<div class="post"><div class="entry-header"><h1>Head</h1></div><p>{words}</p></div>': text,
        f"<article>{body}<p><math><mi>x</mi></math> is a number.</p></article>": f"{text}\n\nx is a number.",
        f'<article><svg width="1"/><svg><text>no</text></svg>{body}</article>': text,
        f"<article>{body}<p><button>Buy</button></p><p class='advert'>Buy</p><p class=\"comment\">Nice</p></article>": text,
        f'<article>{body}</article><section id="comments"><article class="comment-body"><p>{words * 9}</p></article></section>': text,
    }
    assert texts(spark, [(f"http://{at}.com", page) for at, page in enumerate(cases)]) == list(cases.values())


def test_odd_pages(spark):
    rows = [(None, None), ("http://a.com", ""), (None, "plain  text"), ("x", "<p>open <a href='"), ("x", "<" * 5000),
            ("x", "<div>" * 3000 + "deep"), ("x", '<p a="' * 2000)]
    got = texts(spark, rows)
    assert got[:3] == ["", "", "plain text"] and got[3] == "open" and got[5] == "deep"
    assert texts(spark, []) == []


def test_stored_pages_give_their_articles(spark, data_root):
    folder = str(data_root / "sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for row in page_texts(spark, folder).collect():
        article = re.search(r"<article>(.*)</article>", pages[row.page_id], re.S)[1]
        parts = re.split(r"</?(?:p|h1)>", article)
        parts = [" ".join(unescape(re.sub("<[^>]*>", lambda m: " " * (m[0] == "<br>"), part)).split()) for part in parts]
        assert row.text == "\n\n".join(part for part in parts if part) and row.n_chars == len(row.text)
