"""The pages are made up for the tests."""

from galeframe.llm.main_text import align, blocks_of, content_slots, fold, main_texts, page_wrapper

PAGE = """<!DOCTYPE html><html><head><title>T {0}</title><style>p{{margin:0}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy {0}</div>
<article><h1>Head {0} &amp; tail</h1><p><b>One {0}<br>
two</b>&nbsp; three<p>Four<i>teen</i></p>{1}<form>Search</form><section id="comments"><p>Nice!</p></section></article>
<footer>&copy; {0}</footer></body></html>"""
EXPECTED = "Head {0} & tail\n\nOne {0} two three\n\nFourteen"


def test_articles_are_extracted(spark):
    rows = [(i, f"https://H{i % 2}.org/{i}", PAGE.format(i, "<p>Same</p>" * (i % 3)), "x") for i in range(30)]
    rows += [(100, None, None, "x"), (101, "", "", "x"), (102, "https://h0.org/", "a < b &lt; c", "x"),
             (103, "https://long.org", "<article>" + "<p>x y</p>" * 40_000 + "</article>", "x"),
             (104, "https://deep.org", "<div>" * 3000 + "deep", "x"), (1, rows[1][1], rows[1][2], "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(5)
    found = main_texts(pages).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    texts = {r.page_id: r.text for r in found}
    for i in range(30):
        assert texts[i] == EXPECTED.format(i) + "\n\nSame" * (i % 3)
    assert texts[102] == "a < b < c"
    assert texts[100] == texts[101] == "" and texts[103] == "\n\n".join(["x y"] * 40_000) and texts[104] == "deep"
    assert main_texts(pages.limit(0)).count() == 0


def test_pages_without_article_keep_what_changes(spark):
    page = "<body><div class=top>Our site</div><div class=body><p>Story {0}</p><p>More {0}</p></div><div class=end>Bye</div>"
    rows = [(i, "http://plain.org/a", page.format(i)) for i in range(12)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}\n\nMore {i}" for i in range(12)}


def test_templates_of_one_host_are_told_apart(spark):
    article = "<body><div class=date>Day {0}</div><article><p>News {0}</p></article><div class=end>Bye</div>"
    plain = "<body><div class=text><p>Story {0}</p></div><div class=end>Bye</div>"
    rows = [(i, "http://two.org/a", (plain if i % 3 else article).format(i)) for i in range(12)]
    rows += [(50, "http://two.org/b", "<body><h1>Alone</h1><div class=end>Bye</div>")]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}" if i % 3 else f"News {i}" for i in range(12)} | {50: "Alone"}


def test_layout_classes_do_not_hide_the_article():
    texts = lambda page: [text for shape, text in blocks_of(page) if shape[0] in "*#"]
    for page in ('<body class="right-sidebar"><article>A</article>', '<div class="content no-sidebar"><p>A</p></div>',
                 '<div class="right-sidebar"><article>A</article></div>', '<article class="post comment-open">A</article>',
                 '<html class=menu><main class="sidebar">A</main>', '<div class="modal"><main><p>A</p></main></div>',
                 '<main><article class="has-comments">A</article><div class="main-nav">B</div></main>',
                 '<article>A<section id="comments"><article class="comment">B</article></section></article>',
                 '<article>A</article><section id="comments"><article>B</article></section>', '<nav><article>B</article></nav>A'):
        assert texts(page) == ["A"], page


def test_long_attributes_belong_to_their_tag():
    data = "data:image/png;base64," + "iVBORw0KGgo>" * 5000
    page = f"<article title='{data}'><p>A<img src=\"{data}\">B</p></article>"
    found = blocks_of(page)
    assert [text for _, text in found if text] == ["A", "B"] and found[-1][0][0] == "*"
    assert blocks_of('a <b c="d')[0][1] == 'a <b c="d'
    for part in ("<a ", '<a "b" ', "<a 'b\" "):
        assert len(blocks_of(part * 100_000)) <= 1


def test_wrappers_have_slots_optional_and_repeated_groups():
    assert fold([["a", 1, ""], ["b", 2, ""], ["a", 1, ""], ["b", 3, ""]]) == [["a", 1, "+"], ["b", None, "+"]]
    merged = align(page_wrapper("<h1>A</h1><p>x</p>"), page_wrapper("<h1>A</h1><h2>B</h2><p>x</p><p>y</p>"))
    flags = {shape: flags for shape, _, flags in merged if shape[0] == "<"}
    assert flags == {"<h1>": "", "<h2>": "?", "<p>": "+"} and len(content_slots(merged)) == 1
