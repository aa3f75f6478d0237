import re
import tracemalloc

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sitereg.llm import contamination, gru, language_model, languages, near_copies, quality
from .conftest import WORDS


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64(" ".join(words[i:i + 4]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if words and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs):
    found = near_copies.near_copy_groups(docs).collect()
    rows = docs.collect()
    expected = {(r.doc_id, _fingerprint(r.text)) for r in rows}
    assert len(found) == len(rows) and {(r.doc_id, r.fingerprint % 2 ** 64) for r in found} == expected
    group = {r.doc_id: r.component_id for r in found}
    assert group[1] == group[2] == 1 and group[4] == group[5] == group[6] == 4 and group[None] is None and group[9] == 9
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(docs):
    kept = near_copies.without_near_copies(docs)
    groups = {r.component_id for r in near_copies.near_copy_groups(docs).collect()}
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == sorted(g or 0 for g in groups)


def test_repeated_rows_stay_once(spark):
    text = "one two three four five six seven"
    rows = [(1, text, "x"), (1, text, "x"), (2, text, "y"), (3, "other words stand here", None), (None, None, "z"), (None, None, "z")]
    kept = near_copies.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string, digest string"))
    assert kept.columns == ["doc_id", "text", "digest"]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[0], rows[3], rows[4]]))


def test_texts_are_shuffled_once_however_few_copies_there_are(docs):
    plan = near_copies.without_near_copies(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_filters_keep_clean_rows_whole(spark, monkeypatch):
    passage = " ".join(f"word{n}" for n in range(20))
    rows = [(1, passage, "a"), (2, "nothing of the kind", "b"), (2, "nothing of the kind", "b"), (None, None, None), (3, "", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    benchmark = spark.createDataFrame([("i", passage + " more"), (None, None)], "item_id string, text string")
    kept = contamination.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, rows[1:]))
    assert contamination.without_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    network = quality.learned_from(docs, spark.createDataFrame([], "doc_id long, quality int"))
    scores = [r.s for r in docs.select(quality.quality_score("text", network).alias("s")).collect()]
    monkeypatch.setattr(quality, "GOOD", max(scores))
    kept = quality.of_good_quality(docs, network)
    assert kept.columns == docs.columns and kept.count() == scores.count(max(scores))


def test_bit_planes_find_all_links():
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 2 ** 63, 40, np.uint64)
    prints = np.unique(np.concatenate([centres ^ (np.uint64(1) << draw.integers(0, 64, 40).astype(np.uint64)) for _ in range(9)]))
    for radius in (0, 1, 4, 7):
        row, word, near = near_copies.near_pairs(prints, radius)
        links = {(int(r), int(w) * 64 + b) for r, w, bits in zip(row, word, near) for b in range(64) if int(bits) >> b & 1}
        distance = np.bitwise_count(prints[:, None] ^ prints)
        assert links == {(i, j) for i, j in np.argwhere(distance <= radius).tolist() if i != j}


def test_contamination_equals_a_plain_search(spark, docs):
    passage = " ".join(WORDS[:13])
    items = [(1, passage.upper()), (2, "Two, men!"), (3, None), (4, ""), (5, passage), (6, " ".join(WORDS[1:13]) + " nowhere else"), (None, "12 34")]
    added = docs.select("doc_id", "text").union(spark.createDataFrame([(20, "salt " * 400 + passage), (21, " ".join(WORDS[:12]))], "doc_id long, text string"))
    found = contamination.contamination(added, spark.createDataFrame(items, "item_id long, text string")).collect()
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    windows = {}
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(item)
    expected = []
    for row in added.collect():
        words, hit, names = split(row.text), set(), set()
        for window, items_ in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= items_ - {None}
        expected.append((row.doc_id or 0, len(words), len(hit), sorted(map(str, names)), 0 < len(hit) and 20 * len(hit) >= len(words)))
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"], r.contaminated) for r in found) == sorted(expected)


def test_languages(docs):
    found = {r.doc_id: r for r in docs.select("doc_id", languages.predict_language("text", languages.learn_languages(docs)).alias("p")).collect()}
    assert [found[i].p.lang for i in (1, 10, 4, 5, 6, 8)] == ["en", "de", "und", "und", "und", "und"]
    assert all(0 <= r.p.score <= 1 for r in found.values())
    nothing = languages.learn_languages(docs.limit(0))
    assert {r.p.lang for r in docs.select(languages.predict_language("text", nothing).alias("p")).collect()} == {"und"}
    assert 5 not in {r.doc_id for r in languages.in_known_language(docs, languages.learn_languages(docs)).collect()}


def test_chunks_cover_the_text():
    for n in (0, 1, 127, 128, 129, 1000):
        text = bytes(i % 251 + 1 for i in range(n))
        assert {b for row in quality.chunks(text) for b in row.tolist()} - {0} == set(text)


def test_held_out_quality_and_language(spark, small):
    docs, labels = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("documents", "labels"))
    judged = quality.document_quality_job(spark, small).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in judged]) >= 0.8
    told = languages.document_languages_job(spark, small).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert np.mean([r.lang_pred == r.lang for r in told]) >= 0.9


def plain_log_probability(weights, ids):
    """One token after the other, in double precision."""
    w = {name: values.astype(float) for name, values in weights.items()}
    n, h, before, total = gru.HIDDEN, np.zeros(gru.HIDDEN), gru.END, 0
    for token in ids:
        given, own = w["input"][before], h @ w["state"]
        keep, reset = (1 / (1 + np.exp(-(given + own)[i * n:(i + 1) * n])) for i in (0, 1))
        new = np.tanh(given[2 * n:] + reset * own[2 * n:])
        h, before = keep * h + (1 - keep) * new, token
        c, m = divmod(token, gru.MEMBERS)
        for scores, wanted in ((h @ w["class"] + w["class_bias"], c), (h @ w["member"][c] + w["member_bias"][c], m)):
            total += scores[wanted] - np.log(np.exp(scores).sum())
    return total


def test_scores_equal_a_plain_network(monkeypatch):
    """Texts of all lengths, more than there are lanes, and lanes that go on over blocks of steps."""
    monkeypatch.setattr(gru, "LANES", 3)
    monkeypatch.setattr(gru, "STEPS", 32)
    draw, weights = np.random.default_rng(8), gru.new_weights()
    for values in weights.values():
        values += draw.normal(0, 0.3, values.shape).astype(np.float32)
    texts = [draw.integers(0, gru.VOCABULARY, n).astype(np.int32) for n in (1, 2, 200, 3, 33, 64, 1, 31, 7, 90)]
    found = dict(gru.log_probabilities(weights, texts))
    assert [found[i] for i in range(len(texts))] == pytest.approx([plain_log_probability(weights, ids) for ids in texts], rel=1e-4)
    assert list(gru.log_probabilities(weights, [])) == []


def test_network_steps_down_the_slope(monkeypatch):
    """The first step's direction is that of the loss, measured by small changes of the weights."""
    draw, weights = np.random.default_rng(9), gru.new_weights()
    texts = [draw.integers(0, 300, 12).astype(np.int32) for _ in range(20)]
    loss = lambda w: -sum(plain_log_probability(w, ids) for ids in texts)
    after, sums = {k: v.copy() for k, v in weights.items()}, {k: np.full_like(v, 1e12) for k, v in weights.items()}
    gru.train(after, sums, texts, 1e6 * np.sqrt(240))  # with such sums, a step is the slope itself
    for name in weights:
        slope = weights[name].astype(float) - after[name]
        size = 1e-3 / np.abs(slope).max()
        up, down = ({**weights, name: weights[name] + sign * size * slope} for sign in (1, -1))
        assert (loss(up) - loss(down)) / (2 * size) == pytest.approx((slope ** 2).sum(), rel=0.02), name


def test_long_texts_cost_no_memory():
    """A made-up text of 30,000 words among short ones; dealing out all of them at once would take 60 MB and more."""
    texts = (np.full(30_000 if i == 100 else 40, i % 4000, np.int32) for i in range(1000))
    tracemalloc.start()
    gru.train(gru.new_weights(), {k: np.full_like(v, 1e-2) for k, v in gru.new_weights().items()}, texts, 0.01)
    assert tracemalloc.get_traced_memory()[1] < 50 << 20
    tracemalloc.stop()


def test_a_lone_text_takes_few_windows(monkeypatch):
    """Windows hold about as many tokens when few lanes are in use, so the end of a long text costs few passes."""
    passes, output = [], gru._output
    monkeypatch.setattr(gru, "_output", lambda weights, h, ids, *slopes: passes.append(len(ids)) or output(weights, h, ids, *slopes))
    text, weights = np.arange(2560, dtype=np.int32), gru.new_weights()
    (number, found), = gru.log_probabilities(weights, [text])
    assert sum(passes) == 2560 and len(passes) == 10
    assert found == pytest.approx(plain_log_probability(weights, text), rel=1e-4)
    gru.train(weights, {k: np.full_like(v, 1e-2) for k, v in weights.items()}, [text], 0.01)
    assert sum(passes) == 2 * 2560 and len(passes) == 20


def test_quality_learns_from_all_of_a_text(spark, monkeypatch):
    """Made-up long texts, of which the bad ones have one bad line somewhere."""
    draw = np.random.default_rng(6)
    def text(good):
        lines = [" ".join(draw.choice(["bread", "salt", "river", "mill", "town"], 12)) for _ in range(40)]
        if not good:
            lines[draw.integers(40)] = "$$$ BUY!!! $$$ NOW!!! " * 4
        return "\n".join(lines)
    rows = [(i, text(i % 2), i % 2) for i in range(400)] + [(1000, None, 1), (None, "", 0), (1001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = quality.learn_quality(docs.drop("quality"), docs.where("doc_id < 300 or doc_id > 900 or doc_id is null").select("doc_id", "quality"))
    judged = docs.select("doc_id", "quality", quality.quality_score("text", network).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in judged if r.doc_id and 300 <= r.doc_id < 400]) > 0.95
    assert all(0 <= r.score <= 1 for r in judged)


def test_network_learns_from_every_token():
    weights, first = gru.new_weights(), gru.new_weights()
    gru.train(weights, {name: np.full_like(values, 1e-2) for name, values in weights.items()}, [np.arange(1, 101, dtype=np.int32)], 0.1)
    assert (weights["input"] != first["input"]).any(axis=1)[:100].all()


def test_scores_follow_word_counts(docs):
    held = F.col("doc_id") == 2
    found = language_model.score_documents(docs, held).collect()
    assert len(found) == docs.count()
    words = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [""]
    learned = [w for r in docs.collect() if r.doc_id not in (2, None) for w in words(r.text)]
    counts = {w: learned.count(w) for w in set(learned)}
    expected = sorted((r.doc_id or 0, len(w := words(r.text)), sum(x in counts for x in w),
                       round(sum(np.log10((counts.get(x, 0) + 1) / (len(learned) + len(counts) + 1)) for x in w), 6)) for r in docs.collect())
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 and r.train_tokens == len(learned) for r in found)


def test_a_window_has_slopes_only_for_the_classes_in_it():
    slopes, ids = {}, np.array([3 * gru.MEMBERS + 5, 7 * gru.MEMBERS, 3 * gru.MEMBERS])
    gru._output(gru.new_weights(), np.ones((3, gru.HIDDEN), np.float32), ids, slopes)
    for name in ("member", "member_bias"):
        classes, found = slopes[name]
        assert classes.tolist() == [3, 7] and len(found) == 2 and found.any()
