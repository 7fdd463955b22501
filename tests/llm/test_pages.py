"""Page text and address verdicts. All pages and addresses are made up."""

from __future__ import annotations

import time

from roadlens.llm import page_text, urls

ARTICLE = "<h1>Title {0}</h1><p><b>First {0} &amp; <i>more</i>.<br><p>Second\n  part&nbsp;{0} a&lt;b</p><ul><li>One<li>Two</ul>"
PAGE = (
    "<!DOCTYPE html><html><head><title>T</title><script>var a='</p>';</script></head><body><header>Site</header><nav><a href=x>Home</a></nav>"
    "<div class='cookie-notice'>We use cookies</div><article>" + ARTICLE + "<aside>Aside</aside><section id=comments><p>Nice!</section></article>"
    "<form><input>Search</form><footer>&copy; 2020</footer></body></html>"
)
TEXT = "Title {0}\n\nFirst {0} & more.\n\nSecond part {0} a<b\n\nOne\n\nTwo"


def test_article_text_is_extracted_whole():
    assert page_text.extract([PAGE.format(k) for k in range(5)]) == [TEXT.format(k) for k in range(5)]
    assert page_text.extract([PAGE.format("same")] * 4) == [TEXT.format("same")] * 4
    assert page_text.extract([PAGE.format(1)]) == [TEXT.format(1)]


def test_template_text_is_dropped_where_no_article_is_marked():
    pages = [f"<body><div>Company name</div><div class=x><p>Story {k}</p></div><div>Call us</div></body>" for k in range(6)]
    assert page_text.extract(pages) == [f"Story {k}" for k in range(6)]


def test_template_text_is_dropped_inside_articles():
    page = "<main><div class=k1>Get our app</div><div class=k2><h2 class=t>Facts</h2><p>Story {0}</p><p>To be continued</p></div></main>"
    assert page_text.extract([page.format(k) for k in range(6)]) == [f"Facts\n\nStory {k}\n\nTo be continued" for k in range(6)]


def test_text_outside_marked_teasers_is_kept():
    page = "<body><div class=k1><p>Long story number {0}, told in full</p></div><article>Latest news</article><article>Read {0}</article></body>"
    assert page_text.extract([page.format(k) for k in range(6)]) == [f"Long story number {k}, told in full\n\nRead {k}" for k in range(6)]


def test_copies_of_a_page_keep_their_text():
    page = "<body><div class=ad>{1}</div><div>Company name</div><div class=x><p>Story {0}</p></div></body>"
    stories = [0] * 7 + [1, 2, 3]
    assert page_text.extract([page.format(k, n) for n, k in enumerate(stories)]) == [f"Story {k}" for k in stories]
    assert page_text.extract(["<body><p>Story</p></body>"] * 5) == ["Story"] * 5


def test_layout_names_do_not_hide_the_text():
    for names in ("class='right-sidebar'", "class='post comments-open'", "id=search"):
        assert page_text.extract([f"<html {names}><body {names}><p>Story</p></body></html>"]) == ["Story"]
        assert page_text.extract([f"<body><div {names}><main {names}><p>Story</p></main></div></body>"]) == ["Story"]
    article = "<article class=search><p>Doses</p><section id='side-effects'><p>Sleep</p></section><div class='x {}'>No text</div></article>"
    for name in ("side", "site-menu", "related-posts", "cookie_notice", "share-buttons", "comments"):
        assert page_text.extract([article.format(name)]) == ["Doses\n\nSleep"]


def test_broken_pages():
    assert page_text.extract([None, "", "<p", "text &am", "<article><p>cut of", "<!-- x", "<a title='>'>b</a>"]) == ["", "", "", "text &am", "cut of", "", "b"]


def test_open_and_self_closing_elements_lose_nothing():
    assert page_text.extract(["<body><svg/><p>Story</p></body>"]) == ["Story"]
    assert page_text.extract(["<body><p>One</p><button>Buy<p>Two</p></body>"])[0].endswith("Two")
    assert page_text.extract(["<body><button>Buy <b>now</b></button><p>Two</p></body>"]) == ["Two"]
    assert page_text.extract(["<p>See <a class=social href=x>our group</a> for more.</p>"]) == ["See our group for more."]


def test_deep_nesting_takes_linear_time():
    depth = 50_000
    began = time.perf_counter()
    assert page_text.extract(["<div>" * depth + "Story" + "</div></b>" * depth]) == ["Story"]
    assert time.perf_counter() - began < 10


def test_texts_do_not_depend_on_the_order_of_rows(spark):
    page = "<body><div>{1}</div><div class=x><p>Story {0}</p></div></body>"
    rows = [(k, "https://a.example/x", page.format(k, "Seen often" if k % 3 else "Seen less")) for k in range(1500)]
    texts = [
        dict(page_text.main_text(spark.createDataFrame(order, "page_id long, url string, html string")).select("page_id", "text").collect())
        for order in (rows, rows[::-1])
    ]
    assert texts[0] == texts[1] and len(texts[0]) == 1500


def test_every_page_of_a_large_host_keeps_its_text(spark):
    rows = [(k, "http://a.example/x" if k % 3 else f"https://{k}.example", PAGE.format(k), 1) for k in range(200)]
    rows += [(None, None, None, 1), (7, "no address", "plain", 1)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    found = page_text.main_text(pages)
    assert found.columns == ["page_id", "url", "text"]
    texts = sorted((-1 if row.page_id is None else row.page_id, row.text) for row in found.collect())
    expected = [(k, TEXT.format(k)) for k in range(200)] + [(-1, "")] * 2 + [(7, "plain")] * 2
    assert texts == sorted(expected)
    assert page_text.main_text(pages.limit(0)).count() == 0


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
ADDRESSES = {
    "http://A.Example.COM/en/1?x#y": ("a.example.com", "/en/1", "example.com/en/"),
    "http://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/"),
    "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/"),
    "http://example.com": ("example.com", "", None),
    "x?u=http://b.org/c://d": ("b.org", "/c://d", None),
    "no address": ("", "", None),
    None: ("", "", None),
}


def labelled(spark, n=400):
    rows = [(f"https://{'win-big-' if k % 4 == 0 else ''}site{k % 40}.example/p/{k}",) for k in range(n)]
    pages = spark.createDataFrame(rows, "url string")
    host = urls.url_host(pages.url)
    return pages.select("url", host.alias("host"), urls.url_path(pages.url).alias("path"), host.startswith("win-big").alias("bad"))


def test_rules_and_model(spark):
    model = urls.fit(labelled(spark), trees=5)
    new = {"https://win-big-casa.example/q/7": "block", "https://garden.example/p/31": "allow"}
    rows = [(k, url, "x") for k, url in enumerate([*ADDRESSES, *new, *ADDRESSES])]
    pages = spark.createDataFrame(rows, "page_id long, url string, hyphens string")
    found = {row.page_id: row for row in urls.judge_urls(pages, RULES, model).collect()}
    assert len(found) == len(rows)
    for k, url, _ in rows:
        if url in new:
            assert found[k].verdict == new[url]
        else:
            assert tuple(found[k])[1:4] == ADDRESSES[url]
            assert not found[k].rule or found[k].verdict == RULES[found[k].rule]
    assert urls.judge_urls(pages.limit(0), RULES, model).count() == 0


def test_labels_of_one_kind_or_none(spark):
    one_kind = urls.fit(labelled(spark).filter("NOT bad"))
    nothing = urls.fit(labelled(spark).limit(0))
    pages = spark.createDataFrame([(1, "http://a.org/b")], "page_id long, url string")
    for model in (one_kind, nothing):
        assert urls.judge_urls(pages, {}, model).first().verdict == "allow"
