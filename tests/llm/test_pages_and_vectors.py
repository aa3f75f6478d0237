import numpy as np

from sitereg.llm import nearest, page_text, url_rules


def test_layout():
    page = """<title>no</title><p>One<p>two <b>bo</b>ld &amp;<br>next<ul><li>a<li>b</ul><div hidden>no</div><script>"</p>"</script>
        <table><tr><th>Name<th>Qty<tr><td>Pear tree<td>12</table><pre> x\n  y</pre><![odd]]></b><!-- no"""
    assert page_text.page_text(page) == "One\n\ntwo bold &\nnext\n\n- a\n- b\n\nName       Qty\nPear tree  12\n\n x\n  y"


def test_stray_quotes_hide_no_text():
    for tag in ('<p class="a"">', "<p data-n='O'Brien'>", "<p title=it's>", '<p a"b>', '<p ="x>'):
        assert page_text.page_text(f"""{tag}text</p> and <a href="b" title='c'>more</a>""") == "text\n\nand more"
    assert page_text.page_text("""<p title = "a > b" id='>'>text""") == "text"


def test_hidden_is_told_from_names_and_values():
    for given in ('title="ten hidden gems"', 'class="w-full hidden md:flex"', "data-style='display:none'", 'hidden=until-found', 'title="style=\'display:none\'"'):
        assert page_text.page_text(f"<div {given}>text</div>") == "text"
    for given in ("hidden", "HIDDEN=''", 'class="a"hidden', 'style="color:red; Display : none !important"', "style=visibility:hidden"):
        assert page_text.page_text(f"<div {given}>no</div><table><tr><td {given}>no<td>cell</table>") == "cell"


def test_deep_pages_keep_their_layout():
    inner = "<div hidden>no</div><template><b>no</b></template><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>"
    for tag in ("<font>", "<div>"):
        assert page_text.page_text(tag * 20_000 + inner) == "- a\n- b\n\nc  d"
    assert page_text.page_text("<table><tr><td>" * 1000 + "x") == "x"


def test_long_cells_wrap():
    words, link = "a description of many short words " * 3, "x" * 60
    lines = page_text.page_text(f"<table><tr><td>{words}<td>12<td>{words}<tr><td>pear<td>7<td>z<tr><td>{link}<td>5<td>y</table>").split("\n")
    place = lines[0].index("12")
    assert [line[place:place + 1] for line in lines if line[place:].strip() in ("7   z", "5   y")] == ["7", "5"]
    assert " ".join(line[:place].strip() for line in lines[:3]) == words.strip() and lines[0].endswith(words.strip()) and link in lines


def test_cells_that_span_keep_the_columns():
    page = """<table><tr><th colspan=2>Name and town<th>Price<tr><td>Mill<td>Perth<td>12
        <tbody><tr><td rowspan=9>Bread<td>Hobart<td>3<tr><td>Cairns<td>4<tbody><tr><td>Oats<td>Darwin<td>5</table>"""
    assert page_text.page_text(page).split("\n") == [
        "Name and town  Price", "Mill   Perth   12", "Bread  Hobart  3", "       Cairns  4", "Oats   Darwin  5"]
    # columns in which no cell begins take no room, and steps of thousands of rows no padding without bound
    assert page_text.page_text("<table><tr><td colspan=1000>a<td>b") == "a  b"
    assert len(page_text.page_text("<table>" + "<tr><td rowspan=0>ab" * 5000)) < 1 << 23


def test_long_tables_keep_their_columns():
    head, row = f"<table><tr><td>{'x' * 38}<td>1", "<tr><td>pear<td>2"
    short, long = (page_text.page_text(head + row * n).split("\n") for n in (1, 110_000))
    assert short == ["x" * 38 + "  1", "pear" + " " * 36 + "2"] and long == short[:1] + short[1:] * 110_000


def test_what_a_page_reveals():
    assert page_text.page_text("<dialog>closed</dialog><dialog open>opened</dialog><p popover>closed</p>") == "opened"
    page = "<div style='visibility: hidden'>no<p style='visibility: visible !important'>yes<b style='visibility:hidden'>no</b></p>no<pre>no</pre></div>on"
    assert page_text.page_text(page) == "yes\n\non"
    assert page_text.page_text("<div style='display:none'>no<p style='visibility:visible;display:block'>no</div><p hidden style='display:block'>yes") == "yes"


def test_any_page_has_a_text(spark):
    pages = ["", None, "<" * 3000, "<b>" * 5000 + "deep", "<table>" * 400 + "x", '<a href="' * 2000, "<td>cell<li>item</td></p></table>"]
    found = spark.createDataFrame([(p,) for p in pages], "html string").select(page_text.visible_text("html").alias("t")).collect()
    assert found[0].t == "" and found[1].t is None and found[3].t == "deep" and "x" in found[4].t and "item" in found[6].t


def test_url_rules(spark):
    urls = ["https://www.Example.com/en/1", "http://a.example.com/en/1", "http://example.com", "http://example.com/?q", "x://notexample.com/en/",
            "http://b.net/es/", "http://b.net/es", None, "b.net/es/", "http://", "http://b.org/en/#a/b", "http://b.net/fr/2?x://c.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.RULES).collect()}
    assert [found[i][1] for i in range(len(urls))] == ["www.example.com/en/", "example.com/en/", None, "com/", "com/", "net/es/", None, None, None, None, None, "net/fr/"]
    assert found[0] == ("www.example.com", "www.example.com/en/", "allow") and found[5][2] == "block" and found[7] == ("", None, "allow")


def test_very_long_hosts_ask_for_few_keys(spark):
    """A made-up host of 100,000 labels."""
    host = "a." * 100_000 + "net"
    assert len(url_rules._keys(f"{host}/es/".encode(), [1, 4], 3)) == 6
    found = url_rules.judge_urls(spark.createDataFrame([(1, f"https://{host}/es/")], "page_id long, url string"), url_rules.RULES).first()
    assert (found.rule, found.verdict, len(found.host)) == ("net/es/", "block", len(host))


def test_cascade_is_exact():
    listed, others = [f"in{i}" for i in range(500)], [f"out{i}" for i in range(20_000)]
    first = url_rules.Filter.of(listed, 0.1, 0)
    cascade = url_rules.Cascade.finish(first, listed, [key for key in others if key in first])
    assert all(key in cascade for key in listed) and not any(key in cascade for key in others)


def test_nearest_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((3000, 24)) * draw.uniform(0.5, 2, (3000, 1))
    vectors[100:900] = vectors[100]  # very many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(4000, None), (4020, [0.0] * 24), (4040, [float("nan")] * 24), (4060, [1.0, None]), (4080, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest.nearest_vectors(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 3000, 20))
    right = 0
    for query, ids in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        right += len(set(np.lexsort((np.arange(3000), -scores))[:20].tolist()) & set(ids))
    assert right >= 0.9 * 20 * len(found)
    assert found[120] == [i for i in range(100, 121) if i != 120]


def test_one_long_vector_spoils_no_search(spark):
    vectors = np.random.default_rng(1).standard_normal((8000, 64))
    vectors /= np.sqrt((vectors ** 2).sum(axis=1))[:, None]
    vectors[99] *= 3
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest.nearest_vectors(table, table.where("vec_id % 100 = 0")).collect()}
    scores = vectors[::100] @ vectors.T
    scores[np.arange(80), np.arange(0, 8000, 100)] = -np.inf
    right = {(100 * q, int(i)) for q, line in enumerate(scores) for i in np.argsort(-line)[:20]}
    assert len(found & right) >= 0.9 * len(right)
