"""Page extraction and vector search on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from velofleet.llm.page_text import extract_pages
from velofleet.llm.vector_search import nearest_vectors


def test_main_text(spark):
    """Made-up pages: marked furniture, and furniture that only the template gives away."""
    marked = (
        "<html><head><title>T</title></head><body><nav><a>Menu</a></nav><div class='side-bar ad'>Buy</div>"
        "<article><h1>A &amp; B</h1><p>one\n <b>t</b>wo<br>three<script>x('</p>')</script>"
        "<div class='comments'><p>First!</p></div></article><footer>end</footer></body>"
    )
    plain = "<html><body><div class='top'>Always the same</div><div class='body'><p>Story {}</p></div></body></html>"
    rows = [(1, "http://a.example/1", marked), (2, None, None), (3, "odd", "")]
    rows += [(10 + i, f"https://B.example/{i}", plain.format(i)) for i in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_pages(pages).collect()}
    assert found == {1: "A & B one two three", 2: "", 3: ""} | {10 + i: f"Story {i}" for i in range(6)}
    assert extract_pages(pages.where("false")).count() == 0


def test_template_text_inside_articles(spark):
    """Made-up pages: notices inside articles, marked paragraphs, and a template of few pages."""
    article = (
        "<body><article><h1>Title {0}</h1><div><p>Read our offers</div><p class=promo>Buy"
        "<p>Story <span class='share'>Send</span>{0}<p>All rights reserved</article></body>"
    )
    rare = "<body><div class='x'>Rare notice</div><div class='y'>Tale {}</div></body>"
    other = "<body><table><tr><td>Entry {}</table></body>"
    copied = "<body><article><p>Copied story</article></body>"
    rows = [(i, f"http://a.example/{i}", article.format(i)) for i in range(5)]
    rows += [(10 + i, f"http://b.example/{i}", rare.format(i)) for i in range(4)]
    rows += [(20 + i, f"http://b.example/{i}", other.format(i)) for i in range(30)]
    rows += [(60 + i, f"http://c.example/{i}", copied) for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_pages(pages).collect()}
    assert found == (
        {i: f"Title {i} Story {i}" for i in range(5)}
        | {10 + i: f"Tale {i}" for i in range(4)}
        | {20 + i: f"Entry {i}" for i in range(30)}
        | {60 + i: "Copied story" for i in range(5)}
    )


def test_layout_marks_do_not_empty_pages(spark):
    """Made-up pages whose article lies inside marked elements, and teasers that do not count."""
    article = "<article><h1>Title</h1><p>Own story<div class=ads>Buy</div></article>"
    pages = {
        f'<body class="single has-sidebar"><nav>Menu</nav>{article}</body>': "Title Own story",
        f"<body><form id=all><nav>Menu</nav>{article}</form></body>": "Title Own story",
        f"<body><div id=nav-layout><nav>Menu</nav>{article}</div><div>Imprint</div></body>": "Title Own story",
        "<body class=no-sidebar><form><nav>Menu</nav><div><p>Plain story</div></form></body>": "Plain story",
        "<body><div><p>A long story of its own</div><div class=related><article>Teaser</article></div></body>": "A long story of its own",
        "<body><nav>Menu</nav><form>Name</form></body>": "",
    }
    rows = [(i, f"http://h{i}.example/", page) for i, page in enumerate(pages)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert [r.text for r in found.orderBy("page_id").collect()] == list(pages.values())


def test_shared_text_of_articles_stays(spark):
    """Made-up recipes with the same headings, and variants of one page on a small host."""
    recipe = "<body><article><h1>Dish {0}</h1><h2>Ingredients</h2><p>Salt {0}<h2>Method</h2><p>Cook {0}<h3>Offers</h3><p>Buy now</article></body>"
    variant = "<body class='v{0}'><article><h1>Title</h1><p>The same story</article></body>"
    rows = [(i, f"http://a.example/{i}", recipe.format(i)) for i in range(5)]
    rows += [(10 + i, f"http://b.example/{i}", variant.format("abc"[i])) for i in range(3)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == (
        {i: f"Dish {i} Ingredients Salt {i} Method Cook {i}" for i in range(5)}
        | {10 + i: "Title The same story" for i in range(3)}
    )


def test_neighbours_match_brute_force(spark):
    chance = np.random.default_rng(3)
    vectors = chance.normal(size=(400, 12))
    vectors[50:80] = vectors[50]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [1.0]), (None, rows[0][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, 5).collect()
    hits = 0
    for query in range(0, 400, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(400), -scores))[:5]
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5]
        assert all(score == scores[i] for _, i, score in own)
        hits += len({i for _, i, _ in own} & set(best.tolist()))
    assert hits >= 0.9 * 100
    assert nearest_vectors(table.where("false"), F.lit(True)).count() == 0


def test_repeated_vectors_do_not_displace_neighbours(spark):
    vectors = np.random.default_rng(4).normal(size=(60, 8))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    once = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    often = spark.createDataFrame(rows * 2 + rows[:3] * 30, once.schema)
    is_query = F.col("vec_id") % 10 == 0
    found = sorted(nearest_vectors(often, is_query).collect())
    assert len(found) == 6 * 20
    assert found == sorted(nearest_vectors(once, is_query).collect())


def test_queries_in_small_clusters_find_enough(spark):
    chance = np.random.default_rng(5)
    sizes = [40] * 10 + [3] * 10
    centres = np.repeat(10 * np.eye(len(sizes)), sizes, axis=0)
    vectors = centres + chance.normal(scale=0.1, size=centres.shape)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") >= 400).groupBy("query_id").count().collect()
    assert len(found) == 30
    assert {r["count"] for r in found} == {20}
