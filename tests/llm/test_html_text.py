"""Main text of pages: articles as marked up, layouts not seen in fitting, malformed pages."""

import re
from html import unescape

from tessera.llm.html_text import (PageComposer, chosen, corpus_page_texts, extract_text, features, fitted_trees, join_blocks,
                                   main_texts, page_tree)


def test_articles_of_pages(spark, base):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{base}/pages.parquet").collect()}
    found = corpus_page_texts(spark, base).collect()
    assert len(found) == len(pages)
    for r in found:
        article = re.search("<article>(.*)</article>", pages[r["page_id"]], re.S)[1].replace("<br>", " ")
        blocks = (" ".join(unescape(re.sub("<[^>]+>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article))
        assert r["text"] == "\n".join(b for b in blocks if b)
        assert r["n_chars"] == len(r["text"])


def test_layouts_not_seen_in_fitting():
    composer, trees, right = PageComposer(12345), fitted_trees(), 0
    for _ in range(200):
        nodes = page_tree(composer.page())
        kept = chosen(nodes, trees.log_odds(features(nodes)))
        assert all(keep <= (n.parent is None or kept[nodes.index(n.parent)]) for n, keep in zip(nodes, kept))
        right += join_blocks(nodes, kept) == join_blocks(nodes, [n.main for n in nodes])
    assert right > 185


def test_blocks_and_markup():
    html = """<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>one <b>two</b>
      three<br>four<script>var x = "<p>no</p>";</script> five<p>six &lt;p&gt;<!-- no --><ul><li>a<li>b</ul>tail 1 < 2</article>
      <footer>&copy; x</footer>"""
    assert main_texts([html], fitted_trees()) == ["A & B\none two three four five\nsix <p>\na\nb\ntail 1 < 2"]


def test_scripts_end_at_their_own_end_tag():
    article = "<article><h1>Title</h1><p>" + "one two three four " * 9 + "</p></article>"
    text = "Title\n" + " ".join(["one two three four"] * 9)
    for hidden in ("<script>for(i=0;i<n;i++){f(i)}</script>", "<script><!-- f()</SCRIPT >", "<style>/* a<b ' */</style>",
                   "<script>a = '</scripts>' + \"<b title='\"</script>", "<title>a <b and 'c</title>", "<textarea>i<n <!-- </textarea>",
                   "<script><!-- w('<script>f()</script>') --></script>", "<script><!--> w('<script>')</script>",
                   "<template><script>i<n</script></template>", "<svg><title>a</svg>"):
        assert main_texts([f"<body>{hidden}{article}</body>"], fitted_trees()) == [text], hidden
    assert main_texts([f"<body>{article}<script>i<n"], fitted_trees()) == [text]


def test_quote_marks_outside_values():
    before, after = ("<p>" + word * 9 + "</p>" for word in ("one two ", "three four "))
    for part, text in (("<p title=it's>five six</p><p>it's</p>", "five six\nit's"), ('<p class="a"">five six</p>', "five six"),
                       ("<p>x <math><mi>a</mi><mo>+</mo><mi>b</mi><annotation>a+b</annotation></math> y</p>", "x a+b y"),
                       ("<p title='a>b' id = \"'\">a</3>b<!-->c</p>", "abc")):
        found = main_texts([f"<body><article>{before}{part}{after}</article>"], fitted_trees())
        assert found == [" ".join(["one two"] * 9) + f"\n{text}\n" + " ".join(["three four"] * 9)], part


def test_long_broken_pages():
    # read in proportion to their length; each of these would hold a worker for hours otherwise
    for part in ('<p title="x>word ', "<!x ", "<p a=", "<p '", "</b>", "<h1><b>x</h1>", "<"):
        page_tree("<p>" + part * (500_000 // len(part)))


def test_odd_rows(spark):
    rows = [(1, None, None, 1), (2, "u", "", 1), (3, "u", "<p", 1), (4, "u", "<html></html>", 1), (5, "u", "</p></div><!-- open", 1)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")
    assert [r["n_chars"] for r in extract_text(pages).orderBy("page_id").collect()][:2] == [0, 0]
    assert extract_text(pages.limit(0)).count() == 0
