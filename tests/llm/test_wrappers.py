"""Main text of made-up pages: template and content inside articles, names of page parts."""

from __future__ import annotations

import random

from postwave.llm.wrappers import extract_main_text

WORDS = "river stone light paper window garden music silver bridge forest engine letter".split()


def sentences(seed: int, n: int = 40) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


def texts(spark, pages):
    frame = spark.createDataFrame(
        [(i, url, html) for i, (url, html) in enumerate(pages)], "page_id int, url string, html string")
    return [r.text for r in extract_main_text(frame).orderBy("page_id").collect()]


def test_constant_notices_inside_articles_go(spark):
    def page(i):
        return ("https://a.example/%d" % i,
                f"<body><article><h1>Title {i}</h1><p>{sentences(i)}</p>"
                "<p class=hint>Please mail us your view</p></article></body>")
    # Page 3 has many copies, which alone would make its text look constant.
    pages = [page(i) for i in range(8)] + [page(3)] * 40
    got = texts(spark, pages)
    assert got[:8] == [f"Title {i} {sentences(i)}" for i in range(8)]
    assert set(got[8:]) == {got[3]}


def test_an_article_repeated_under_other_titles_stays(spark):
    pages = [("https://b.example/", f"<article><h1>Copy {i}</h1><p>{sentences(1)}</p></article>")
             for i in range(10)]
    assert texts(spark, pages) == [f"Copy {i} {sentences(1)}" for i in range(10)]


def test_notices_of_a_rare_layout_go_too(spark):
    common = [("https://c.example/", f"<body><div class=text>{sentences(i)}</div></body>")
              for i in range(20)]
    rare = [("https://c.example/", f"<body><section><div class=top>Our shop opens at nine</div>"
             f"<div class=text>{sentences(50 + i)}</div></section></body>") for i in range(5)]
    assert texts(spark, common + rare) == [
        sentences(i) for i in range(20)] + [sentences(50 + i) for i in range(5)]


def test_names_of_page_parts(spark):
    hidden = ["reader-comments", "ad-slot", "site-footer", "cookie-banner", "comment-list", "ads"]
    article = f"<article>{sentences(2)} <span class=notice>word</span> here</article>"
    pages = [(None, f"<body><article>{sentences(2)}<div class='{name}'>buy now</div></article>")
             for name in hidden]
    pages += [(None, f"<body class='{name}'>{article}</body>") for name in ("no-sidebar", "has-sidebar")]
    pages += [(None, f"<div class='content has-sidebar comments-open'>{article}</div>"), (None, None), ("", "")]
    got = texts(spark, pages)
    assert got[:6] == [sentences(2)] * 6
    assert got[6:9] == [f"{sentences(2)} word here"] * 3
    assert got[9:] == ["", ""]
