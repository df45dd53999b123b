"""Main text of web pages whose markup is made up for the tests."""

import pytest

from txnrisk.llm.html_text import extract_text, main_text


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r["page_id"]: r["text"] for r in extract_text(pages.repartition(3)).collect()}


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &lt;b&gt; 1 < 2 &amp;amp; AT&amp;T", "plain <b> 1 < 2 &amp; AT&T"),
    ("<p>a<b>b</b>c<br>d<p>e\n&nbsp; f<!-- <p>no</p> --></p>g<li>h<li>i", "abc d e f g h i"),
    ("<script>var t='<p>no</p>';</script><STYLE>no</STYLE ><p title='a > b'>yes</p><script>no", "yes"),
    ("<header>no</header><article><header><h1>Title</h1></header><p>One</p><footer>no</footer></article><p>no</p>", "Title One"),
    ("<nav><ul><li>no</ul></nav><div id=main-content class='post'><p>yes</div><div class='sideBar sidebar'>no</div>", "yes"),
    ("<form><button>no</button><article>yes<div class=ad>no</div><p it's>and</p></article>"
     "<section id='comments'><article>no</article></section></form>", "yes and"),
    ("<main><p>cut off <b>here</p><p>and the", "cut off here and the"),
    ("<article>yes</article", "yes"),
    ("<article>" + "<div>" * 3000 + "x " * 100_000 + "</article>", ("x " * 100_000).strip()),
])
def test_one_page(html, text):
    assert main_text(html, set(), set()) == text


def site(i, n, body):
    # The division "note" is the same on each page, the box of links is not.
    links = "".join(f"<a href='/{j}'>topic {j}</a> " for j in range(i, i + 9))
    return f"<html><body><div class=x><span>Read this first</span></div><div class=y>{links}</div><div class=z>{body}</div>"


def test_template_is_left_out_where_pages_mark_no_article(spark):
    rows = [(i, f"http://Site.example/{i}", site(i, 30, f"<p>Story {i}</p><p>Same line</p><p>End {i % 3}</p>")) for i in range(30)]
    # Too few pages to tell a template from an article.
    rows += [(100 + i, f"http://few.example/{i}", "<div>Only this</div>") for i in range(3)]
    rows += [(200, None, "<div>No host</div>"), (201, "http://site.example", None), (201, "http://site.example", None)]
    got = texts(spark, rows)
    assert all(got[i] == f"Story {i} Same line End {i % 3}" for i in range(30))
    assert [got[100], got[200], got[201]] == ["Only this", "No host", ""]


def test_copied_articles_are_no_template(spark):
    def page(title, *paragraphs):
        return f"<body><main><h1>{title}</h1>{''.join(f'<p>{p}</p>' for p in paragraphs)}<div class=k>Read more</div></main>"

    rows = [(i, f"http://a.example/{i}", page("Copy", "One", "Two")) for i in range(40)]
    rows += [(40 + i, f"http://a.example/{i}", page(f"T{i}", f"P{i}")) for i in range(5)]
    got = texts(spark, rows)
    assert all(got[i] == "Copy One Two" for i in range(40)) and got[41] == "T1 P1"


def test_other_columns_stay(spark):
    pages = spark.createDataFrame([(1, "http://a/", "<p>x", "old", 5)], "page_id int, url string, html string, text string, host int")
    assert [r.asDict() for r in extract_text(pages).collect()] == [{"page_id": 1, "url": "http://a/", "host": 5, "text": "x"}]
    assert extract_text(pages.limit(0)).collect() == []
