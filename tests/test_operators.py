import itertools
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sitereg.operators.components import connected_components
from sitereg.operators.dedup import first_per_key
from sitereg.operators.numbering import number_rows


def test_number_rows_matches_row_number_and_has_no_gaps(spark):
    rng = random.Random(3)
    # a hot leading key (a third of all rows) and nulls in the second key
    rows = [(1 if i % 3 == 0 else rng.randint(2, 50), None if i % 17 == 0 else f"k{i:05d}") for i in range(900)]
    df = spark.createDataFrame(rows, "a int, b string")
    numbered = number_rows(df, [F.col("a").asc(), F.col("b").asc_nulls_last()], "n", partitions=7)
    expected = df.withColumn("n", F.row_number().over(Window.orderBy(F.col("a"), F.col("b").asc_nulls_last())))
    def as_map(frame):
        return {r["n"]: (r["a"], r["b"]) for r in frame.collect()}

    got = as_map(numbered)
    assert sorted(got) == list(range(1, len(rows) + 1))
    assert got == as_map(expected)


def test_first_per_key_keeps_smallest_order_and_collapses_null_keys(spark):
    df = spark.createDataFrame(
        [("a", 3, "x"), ("a", 1, "y"), (None, 5, "p"), (None, 2, "q"), ("b", 9, None)],
        "k string, o int, v string")
    out = {r["k"]: (r["o"], r["v"]) for r in first_per_key(df, ["k"], ["o"]).collect()}
    assert out == {"a": (1, "y"), None: (2, "q"), "b": (9, None)}


def brute_jaccard(left, right, t):
    out = set()
    for (i, a), (j, b) in itertools.product(left, right):
        a, b = set(a), set(b)
        if a and b and len(a & b) / len(a | b) >= t:
            out.add((i, j))
    return out


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {n: min(m for m in parent if find(m) == find(n)) for n in parent}


def test_connected_components_equal_union_find(spark):
    rng = random.Random(11)
    edges = [(i, i + 1) for i in range(0, 40)]  # a long chain
    edges += [(rng.randint(100, 200), rng.randint(100, 200)) for _ in range(80)]
    edges += [(500, 500 + k) for k in range(1, 30)]  # a hub
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    expected = union_find([(u, v) for u, v in edges if u != v])
    assert got == expected


def test_salted_left_join_equals_the_plain_left_join(spark):
    from sitereg.operators.skew import salted_left_join
    rng = random.Random(5)
    # one hot key holds most of the right side; some left keys have no partner, some are null
    left = [(i, rng.choice(["hot", "hot", "a", "b", "none", None])) for i in range(200)]
    right = [(f"r{i}", "hot" if i % 4 else rng.choice(["a", "b", None])) for i in range(300)]
    ldf = spark.createDataFrame(left, "lid int, lkey string")
    rdf = spark.createDataFrame(right, "rid string, rkey string")
    plain = ldf.join(rdf, F.col("lkey") == F.col("rkey"), "left")
    salted = salted_left_join(ldf, rdf, "lkey", "rkey", hot_rows=10, salts=7)
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
    strict = salted_left_join(ldf, rdf, "lkey", "rkey", hot_rows=10, salts=7,
                              extra_condition=F.col("lkey") != F.lit("hot"))
    expected = ldf.join(rdf, (F.col("lkey") == F.col("rkey")) & (F.col("lkey") != F.lit("hot")), "left")
    assert strict.exceptAll(expected).count() == 0 and expected.exceptAll(strict).count() == 0
