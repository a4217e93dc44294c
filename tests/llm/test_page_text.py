import html
import random
import time

from canopy.llm import page_text

# Pages made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{{}}</style><script>var t="</p><p>no</p>";</script></head><body class="page">
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<div class="ad">Buy <b>now</b></div><aside>More</aside><div class="post-{n}"><article><header><h1>Title &lt;{n}&gt;</h1></header>
<p><b>First   <i>block</i>,<br>one &amp; the&nbsp;same<br><p>Sec<!-- x -->ond &copy; a < b</p><ul><li>item 1<li>item 2</ul>
<form><input name=q><p>no</p></form><blockquote><p>quoted</p></blockquote>{more}</article><div class="comments"><p>{talk}</p></div></div>
<footer>&copy; nobody</footer></body></html>"""
TEXT = "Title <{n}>\nFirst block, one & the same\nSecond © a < b\nitem 1\nitem 2\nquoted"


def test_article_without_what_surrounds_it(spark):
    rows = [(i, f"https://Host.example/{i}", PAGE.format(n=i, more="", talk="long talk " * 99)) for i in range(9)]
    want = {i: TEXT.format(n=i) for i in range(9)}
    rows += [(20, None, None), (21, "https://host.example/x", ""), (22, "other", "plain text"), (23, "https://host.example/y", "<div><p>only</div>"),
             (24, "https://host.example/z", "<p>cut off <b"), (25, "x", "<script>never closed")]
    want |= {20: "", 21: "", 22: "plain text", 23: "only", 24: "cut off <b", 25: ""}
    long = "word " * 200_000
    rows.append((30, "https://host.example/30", PAGE.format(n=30, more=f"<p>{long}</p>", talk="x")))
    want[30] = TEXT.format(n=30) + "\n" + long.strip()
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    found = page_text.extract(table).collect()
    assert {r.page_id: r.text for r in found} == want
    assert all(r.n_chars == len(r.text) for r in found) and {(r.page_id, r.url) for r in found} == {(r[0], r[1]) for r in rows}
    assert page_text.extract(table.limit(0)).count() == 0


def test_the_host_decides_where_a_page_alone_would_not(spark):
    page = "<body><div class=text><p>{}</p></div><div class=box><p>{}</p></div></body>"
    rows = [(i, "http://h/", page.format("article " * 20, "box")) for i in range(20)] + [(20, "http://h/", page.format("short", "box " * 50))]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[20] == "short"


def texts(spark, pages):
    rows = [(i, "http://h/" if len(pages) > 9 else f"http://h{i}/", p) for i, p in enumerate(pages)]
    found = page_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    return [r.text for r in sorted(found)]


def test_all_containers_of_an_article_are_kept(spark):
    long, list_ = "text " * 99, "<li>" + "item " * 99
    nested = "<article><header><h1>Title {}</h1></header><div class=entry-content><p>" + long + "</p></div></article>"
    split = "<div class=page><div class=title><h1>Title {}</h1></div><div class=lead><p>" + "lead " * 30 + "</p></div><div class=text><p>" + long + "</p></div></div>"
    for page in (nested, split):
        found = texts(spark, [page.format(i) for i in range(12)])
        assert all(t.startswith(f"Title {i}\n") and long.strip() in t and ("lead" in t) == (page is split) for i, t in enumerate(found))
    assert texts(spark, [f"<div class=text><p>before</p><ul>{list_}</ul><p>after</p></div>"])[0].split("\n")[::2] == ["before", "after"]


def test_class_words_do_not_leave_out_an_article(spark):
    body, talk = "<h1>Title</h1><p>Some text</p>", "<div class=comments><article class=comment><p>" + "talk " * 50 + "</p></article></div>"
    pages = [
        f"<div class='content has-sidebar'>{body}</div>", f"<article class='post comments-open'>{body}</article>{talk}",
        f"<article class='post category-social'>{body}</article>", f"<div class='header-wide'><article>{body}</article></div>",
        "<article><div class='entry-header'><h1>Title</h1></div><p>Some text</p></article>", f"<div class=post>{body}</div>{talk}",
        f"<main>{body}</main><div class=sidebar><article><p>{'other ' * 50}</p></article></div>",
    ]
    assert texts(spark, pages) == ["Title\nSome text"] * len(pages)


def test_malformed_pages_take_time_in_proportion_to_their_length():
    start, text = time.monotonic(), "word"
    assert page_text.main_text("<a " * 350_000, [], []).startswith("<a <a")
    assert page_text.main_text("<a '\"" * 200_000 + f"></a><p>{text}</p>", [], []).endswith(text)
    assert page_text.main_text("<div>x" * 100_000 + f"<article>{text * 50_000}</article>", [], []) == text * 50_000
    assert page_text.main_text("<div class=sidebar><article>x" * 30_000, [], []).startswith("x\nx")
    assert page_text.main_text("<div>" * 50_000 + "</p></b>" * 50_000 + text, [], []) == text
    assert time.monotonic() - start < 60


WORDS = ["word", "naïve", "a<b", "&", "R&D", "©", '"so"', "日本", "x>y", "&amp;", "it's", "1,000", "<p>", "😀"]
AROUND = [
    "<nav><ul><li><a href=/>Menu</a></ul></nav>", "<header><p>Site</p></header>", "<aside><p>See also</p></aside>", "<footer>Imprint</footer>",
    "<script>if (a < b) document.write('<p>no</p>')</script>", "<style>p > b {}</style>", "<form><label>Search<input></label></form>",
    "<div class=cookie-notice><p>We use cookies</p></div>", "<div id=comments><p>First!</p></div>", "<div class=sidebar><p>Tags</p></div>", "<!-- <p>old</p> -->",
]


def written(rng, word):
    """A word with its characters as they are or as references, and perhaps inside inline markup."""
    forms = [lambda c: html.escape(c), lambda c: f"&#{ord(c)};", lambda c: f"&#x{ord(c):x};"]
    text = "".join(rng.choices(forms, (8, 1, 1))[0](c) for c in word)
    return rng.choices(["{}", "<b>{}</b>", "<a href='/?a=1&b=>'>{}</a>", "<span\nclass=x>{}<!-- > --></span>"], (12, 1, 1, 1))[0].format(text)


def made_page(rng, container):
    """A page made up around known blocks, and the text that it holds."""
    blocks = [rng.choices(WORDS, k=rng.randint(3, 40)) for _ in range(rng.randint(4, 12))]
    body = []
    for words in blocks:
        text = "".join(written(rng, w) + rng.choice([" ", "  ", "\n\t", "&nbsp;", " <br>"]) for w in words)
        body.append(rng.choice(["<p>{}</p>", "<P class=x> {}", "<h2>{}</h2>", "<ul><li>{}</ul>", "<blockquote><p>{}</p></blockquote>"]).format(text))
    around = rng.sample(AROUND, 6)
    page = "".join([*around[:3], container, *body, f"</{container[1:].split()[0].rstrip('>')}>", *around[3:]])
    return f"<!doctype html><html><head><title>Site</title></head><body>{page}</body></html>", "\n".join(" ".join(b) for b in blocks)


def test_known_blocks_come_back_from_pages_written_in_many_ways(spark):
    rng = random.Random(8)
    for container in ("<article>", "<main id=m>", "<div class=post-body>"):
        pages = [made_page(rng, container) for _ in range(60)]
        found = texts(spark, [page for page, _ in pages])
        for got, (page, want) in zip(found, pages, strict=True):
            assert got == want, page
