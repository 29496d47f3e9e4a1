"""Vector search against brute force, and main text of small pages made up for the tests."""

import numpy as np

from storeroom.llm.page_text import extract_text, main_blocks, read_page
from storeroom.llm.vector_search import top_matches, whole_vectors


def test_search_equals_brute_force(spark):
    random = np.random.default_rng(4)
    vectors = random.integers(-3, 4, (400, 6)) / 256  # few values, so there are many ties
    rows = [(i, [float(x) for x in v], "clash") for i, v in enumerate(vectors)]
    rows += [(900, None, ""), (901, [0.0, None] + [0.0] * 4, ""), (902, [float("nan")] * 6, ""), (None, [0.0] * 6, "")]
    table = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string"), "embedding")
    found = sorted(tuple(row) for row in top_matches(table, table.where("vec_id % 50 = 0")).collect())
    whole = np.floor(vectors * 256).astype(int)
    expected = []
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        expected += [(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)]
    assert found == expected


def test_fewer_candidates_than_asked_for(spark):
    table = spark.createDataFrame([(50, [1.0]), (51, [2.0]), (52, [3.0])], "vec_id long, vec array<double>")
    assert [tuple(r) for r in top_matches(table, table.where("vec_id = 50")).orderBy("rank").collect()] == [(50, 1, 52, 3), (50, 2, 51, 2)]
    assert top_matches(table.limit(0), table.limit(0)).count() == 0


def test_repeated_query_has_one_list(spark):
    table = spark.createDataFrame([(i, [float(i)]) for i in range(1, 21)], "vec_id long, vec array<double>")
    query = table.where("vec_id = 1")
    found = top_matches(table, query.unionByName(query)).orderBy("rank").collect()
    assert [row.vec_id for row in found] == [20, 19, 18, 17, 16]


PAGE = """<html><head><title>t</title><style>p{{}}</style></head><body><header><h1>Site</h1></header>
<div id="cookie-notice">We use cookies</div><nav><ul><li>Menu</ul></nav><main><article><header><h1>Head &amp; tail {n}</h1></header>
<p>One<br>two  <b>three</b><p>Number {n}<ul><li>a {n}<li>b</ul><div class="ad">Buy</div><script>"<p>x</p>"</script>
<p class="kicker">Read on every day</p></article><section class="comments"><article class="comment">First!</article></section></main>
<form>Search</form><footer>The end</footer>"""


def test_main_text_without_what_every_page_of_the_host_has(spark):
    rows = [(i, f"https://News.example/{i}", PAGE.format(n=i), "clash") for i in range(30)]
    rows += [(100, None, None, ""), (101, "odd", "", ""), (102, "http://a.example", "plain &lt;text&gt; &am", ""), rows[0]]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    texts = {row.page_id: row.text for row in found}
    assert len(found) == len(rows)
    assert texts[7] == "Head & tail 7\nOne two three\nNumber 7\na 7\nb"
    assert texts[100] == texts[101] == ""
    assert texts[102] == "plain <text> &am"
    assert all(row.n_chars == len(row.text) for row in found)


def test_names_that_only_contain_an_asides_name_are_main_text():
    def texts(html):
        return [text for _, _, text in main_blocks(read_page(html))]

    assert texts('<div class="content-sidebar-wrap"><article><p>Story</article></div>') == ["Story"]
    assert texts('<div class="sidebar"><article><p>Story</article></div><p>Rest') == ["Story"]
    assert texts('<h2 id="search">Search</h2><section id="related-work"><p>Work</section><div class="ad">Buy</div>') == ["Search", "Work"]
    assert texts('<article>Story</article><div class="comments"><article>First!</article></div>') == ["Story"]


def test_asides_by_compound_names_and_articles_in_forms():
    def texts(html):
        return [text for _, _, text in main_blocks(read_page(html))]

    assert texts('<form action="/"><nav>Menu</nav><div><article><p>Story</article></div><p>Go</form>') == ["Story"]
    assert texts("<form><input><p>Search</form><p>Story") == ["Story"]
    assert texts("<article><p>Story<form>Vote</form></article>") == ["Story"]
    for name in ("comments-area", "comment-list", "site-footer", "sidebar-left", "cookie-banner", "Related_Items"):
        assert texts(f'<article><p>Story</p><div class="{name}">Other</div></article>') == ["Story"]
        assert texts(f'<p>Story</p><div id="{name}">Other</div>') == ["Story"]
    for name in ("related-work", "search-and-rescue", "ad-hoc-queries", "text-block", "content-sidebar-wrap"):
        assert texts(f'<article><p>Story</p><div class="{name}">More</div></article>') == ["Story", "More"]


def test_article_text_that_repeats_stays(spark):
    cells = "<table>" + "<tr><td>yes<td>no" * 20 + "</table>"
    heads = ["Causes", "Effects", "Sources"]
    rows = [(0, "http://table.example/", cells)]
    rows += [(i, f"http://copies.example/{i}", "<h1>Headline</h1><p>Story") for i in range(1, 21)]
    rows += [(i, f"http://heads.example/{i}", f"<article><h2>{heads[i % 3]}</h2><p>Text {i}</article>") for i in range(100, 400)]
    found = {row.page_id: row.text for row in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0].split() == ["yes", "no"] * 20
    assert {found[i] for i in range(1, 21)} == {"Headline\nStory"}
    assert all(found[i] == f"{heads[i % 3]}\nText {i}" for i in range(100, 400))


def test_unnamed_menus_and_notices_by_the_style_tree(spark):
    menus = ["Home News Sport", "Home Games", "Start"]
    page = (
        '<div class="xa"><ul><li>{menu}</ul></div><div class="xb"><h1>Title {n}</h1><p>Story {n}<h2>Sources</h2><ul><li>Book</ul></div>'
        '<div class="xc"><div><p>All rights</div></div>'
    )
    rows = [(i, f"http://tree.example/{i}", page.format(n=i, menu=menus[i % 3])) for i in range(60)]
    rows += [(100 + i, f"http://small.example/{i}", page.format(n=i, menu=menus[i % 3])) for i in range(5)]
    found = {row.page_id: row.text for row in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Title {i}\nStory {i}\nSources\nBook" for i in range(60))
    # Too few pages to tell.
    assert found[101] == "Home Games\nTitle 1\nStory 1\nSources\nBook\nAll rights"
