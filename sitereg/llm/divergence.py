"""How far the sources of a corpus use words differently, and which words tell a source from its language.

Each task folds whole documents into stripes: a hash table from a language's
term to the number of documents that hold it and its count in each source.
Full tables spill; spilled stripes of one term are merged by key, and merged
stripes give the divergences directly, since a stripe holds a term's counts in
all sources.  What one task holds is a bounded number of counts, and at the end
one sum for each pair of a language's sources, as the result itself does.

The divergence of two sources adds ``(p - q)² / (p + q)`` over the language's
terms, where ``p`` and ``q`` are a term's shares in billionths, each count
raised by two so that unseen terms don't dominate.  All of it is integer work.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitereg.llm.common import distinct_words, saved
from sitereg.sources.tables import read_table

#: A term counts in a language from so many of its documents on.
LEAST_DOCUMENTS = 10
#: Terms reported for each source.
REPORTED = 10
#: Counts that a task holds before it spills; terms in at least so many of its documents stay.
HELD, STAYING = 300_000, 1000
#: Shares are counted in parts of this.
WHOLE = 10 ** 9
#: The stripe that lists a language's sources, with their documents in place of counts.  No term is empty.
ALL_SOURCES = b""
STRIPES = "lang string, term binary, n_documents long, sources array<string>, counts array<long>"
# letters stay, A-Z in lower case; any other ASCII character separates terms
_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))

#: ``(lang, term)`` to counts by source, and under None to the number of documents
Stripes = dict[tuple[str, bytes], dict[str | None, int]]


def _fold(texts: list[bytes], groups: list[tuple[str, str]], stripes: Stripes) -> int:
    """Add documents, each of the given language and source, to the stripes; returns how many counts were added or changed."""
    distinct, codes, bounds = distinct_words(texts)
    names = sorted(set(groups))
    of_text = np.array([{g: i for i, g in enumerate(names)}[g] for g in groups])
    # each document's distinct terms with their counts, then those of each group
    cells, counts = np.unique(np.repeat(np.arange(len(texts)), np.diff(bounds)) * len(distinct) + codes, return_counts=True)
    text, term = np.divmod(cells, len(distinct))
    cells, place, documents = np.unique(term * len(names) + of_text[text], return_inverse=True, return_counts=True)
    sums = np.zeros(len(cells), np.int64)
    np.add.at(sums, place, counts)
    term, group = np.divmod(cells, len(names))
    for t, g, n, held in zip(term.tolist(), group.tolist(), sums.tolist(), documents.tolist()):
        if distinct[t]:
            lang, source = names[g]
            stripe = stripes[lang, distinct[t]]
            stripe[source] = stripe.get(source, 0) + n
            stripe[None] = stripe.get(None, 0) + held
    for lang, source in groups:
        stripe = stripes[lang, ALL_SOURCES]
        stripe[source] = stripe.get(source, 0) + 1
        stripe[None] = stripe.get(None, 0) + 1
    return len(cells)


def _rows(stripes: Stripes) -> pa.RecordBatch:
    langs, terms = zip(*stripes) if stripes else ((), ())
    documents = [stripe.pop(None) for stripe in stripes.values()]
    return pa.RecordBatch.from_arrays(
        [pa.array(langs, pa.string()), pa.array(terms, pa.binary()), pa.array(documents, pa.int64()),
         pa.array([list(s) for s in stripes.values()], pa.list_(pa.string())),
         pa.array([list(s.values()) for s in stripes.values()], pa.list_(pa.int64()))],
        ["lang", "term", "n_documents", "sources", "counts"])


def _stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stripes: Stripes = defaultdict(dict)
    held = 0
    for batch in batches:
        groups = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
        texts, first, size = [], 0, 0
        for i, text in enumerate(batch.column("text")):
            texts.append(text.as_py().translate(_TABLE))
            size += len(texts[-1])
            if size > 4 << 20 or i == batch.num_rows - 1:
                held += _fold(texts, groups[first:i + 1], stripes)
                texts, first, size = [], i + 1, 0
                if held > HELD:  # frequent terms stay, so that few rows of each leave a task
                    staying = defaultdict(dict, {k: s for k, s in stripes.items() if s[None] >= STAYING})
                    yield _rows({k: s for k, s in stripes.items() if k not in staying})
                    stripes, held = staying, sum(map(len, staying.values()))
    yield _rows(stripes)


def _merged(table: pa.Table) -> pa.Table:
    """One stripe for each run of rows of one language and term."""
    rows = table.combine_chunks().to_batches()[0]
    lang, term = (rows.column(c).dictionary_encode().indices.to_numpy() for c in ("lang", "term"))
    new = np.concatenate(([True], (np.diff(lang) != 0) | (np.diff(term) != 0)))
    firsts = np.flatnonzero(new)
    sizes = np.diff(rows.column("sources").offsets.to_numpy())
    sources = rows.column("sources").flatten().dictionary_encode()
    cells, place = np.unique(np.repeat(np.cumsum(new) - 1, sizes) * len(sources.dictionary) + sources.indices.to_numpy(), return_inverse=True)
    counts = np.zeros(len(cells), np.int64)
    np.add.at(counts, place, rows.column("counts").flatten().to_numpy())
    stripe, source = np.divmod(cells, len(sources.dictionary))
    offsets = pa.array(np.searchsorted(stripe, np.arange(len(firsts) + 1)), pa.int32())
    return pa.table([rows.column("lang").take(firsts), rows.column("term").take(firsts),
                     np.add.reduceat(rows.column("n_documents").to_numpy(), firsts),
                     pa.ListArray.from_arrays(offsets, sources.dictionary.take(source)), pa.ListArray.from_arrays(offsets, pa.array(counts))],
                    table.column_names)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge rows sorted by language and term; the last stripe waits, merged, for more of its rows."""
    waiting = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            merged = _merged(rows if waiting is None else pa.concat_tables([waiting.cast(rows.schema), rows]))
            yield from merged.slice(0, len(merged) - 1).to_batches()
            waiting = merged.slice(len(merged) - 1)
    if waiting is not None:
        yield from waiting.to_batches()


def term_stripes(docs: DataFrame) -> DataFrame:
    """One row per language and term of ``docs(text, lang, source)``: its documents, and its count in each source.

    Nulls count as empty strings.  A row with an empty term lists each
    language's sources and their numbers of documents.
    """
    read = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")),
                       F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    return (read.mapInArrow(_stripes, STRIPES).repartition("lang", "term").sortWithinPartitions("lang", "term")
            .mapInArrow(_merge, STRIPES))


class Totals(NamedTuple):
    """A language's sources in order, their numbers of kept terms' occurrences, and the number of kept terms."""

    sources: list[str]
    occurrences: np.ndarray
    terms: int


def _shares(counts: np.ndarray, occurrences: np.ndarray | int, terms: int) -> np.ndarray:
    """``1 + floor(WHOLE * (count + 2) / (occurrences + 2 * terms))``, by long division, so that nothing overflows."""
    by = occurrences + 2 * terms
    found, rest = np.divmod(counts + 2, by)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, by)
        found = found * 1000 + digits
    return found + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _measure(totals: dict[str, Totals], reported: int) -> Callable:
    """Each task's share of the sums for pairs of sources, and its most telling terms."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        best: dict[tuple[str, int], list[tuple[int, bytes]]] = defaultdict(list)
        for batch in batches:
            lang, sizes = np.array(batch.column("lang").to_pylist(), object), np.diff(batch.column("sources").offsets.to_numpy())
            row, terms = np.repeat(np.arange(batch.num_rows), sizes), batch.column("term").to_pylist()
            sources = batch.column("sources").flatten().dictionary_encode()
            for name in set(lang.tolist()):
                known = totals[name]
                codes = {s: i for i, s in enumerate(known.sources)}
                column = np.array([codes.get(s, -1) for s in sources.dictionary.to_pylist()])[sources.indices.to_numpy()]
                counts = np.zeros((batch.num_rows, len(codes)), np.int64)
                own = (lang == name)[row]
                counts[row[own], column[own]] = batch.column("counts").flatten().to_numpy()[own]
                rows = np.flatnonzero((lang == name) & np.array([t != ALL_SOURCES for t in terms]))
                counts = counts[rows]
                total = sums.setdefault(name, np.zeros((len(codes), len(codes)), np.int64))
                if not len(rows):
                    continue
                shares = _shares(counts, known.occurrences, known.terms)
                common = _shares(counts.sum(axis=1), int(known.occurrences.sum()), known.terms)
                for s in range(len(codes)):
                    total[s] += _distance(shares[:, s, None], shares).sum(axis=0)
                    more = np.flatnonzero((counts[:, s] > 0) & (shares[:, s] > common))
                    values = _distance(shares[more, s], common[more])
                    if len(more) > reported:  # all that tie with the last one reported
                        near = values >= np.partition(values, -reported)[-reported]
                        more, values = more[near], values[near]
                    found = best[name, s] + [(-v, terms[rows[i]]) for i, v in zip(more.tolist(), values.tolist())]
                    best[name, s] = sorted(found)[:reported]
        found = [(name, totals[name].sources[a], "pair", totals[name].sources[b].encode(), int(total[a, b]))
                 for name, total in sums.items() for a in range(len(total)) for b in range(len(total)) if a != b]
        found += [(name, totals[name].sources[s], "term", term, -value) for (name, s), terms in best.items() for value, term in terms]
        columns = zip(*found) if found else [()] * 5
        kinds = [pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["lang", "source", "part", "item", "value"])

    return measure


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, reported: int = REPORTED) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` over ``docs(text, lang, source)``.

    Part ``pair`` gives a source's divergence from each other source of its
    language, part ``term`` the ``reported`` terms by which it differs most
    from its language, among those that it uses more.  Ranks start at 1, ties
    go to the smaller item.  Nulls count as empty strings, which are a language
    or source like any other; a source without terms differs by nothing but the
    others' counts, and in a language without kept terms all values are 0.
    """
    kept = saved(term_stripes(docs).where((F.col("n_documents") >= least_documents) | (F.length("term") == 0)), "term-stripes")
    is_term = F.length("term") > 0
    counts = kept.select("lang", is_term.alias("t"), F.explode(F.arrays_zip("sources", "counts")).alias("c")).groupBy("lang", F.col("c.sources").alias("source")) \
        .agg(F.sum(F.when(F.col("t"), F.col("c.counts")).otherwise(0)).alias("n"))
    terms = {row.lang: row.n for row in kept.groupBy("lang").agg(F.count(F.when(is_term, 1)).alias("n")).collect()}
    # one number per source of a language, of which the result holds all pairs
    by_lang: dict[str, list[tuple[str, int]]] = defaultdict(list)
    for row in counts.collect():
        by_lang[row.lang].append((row.source, row.n))
    totals = {lang: Totals([s for s, _ in sorted(rows)], np.array([n for _, n in sorted(rows)], np.int64), terms[lang])
              for lang, rows in by_lang.items()}
    measured = kept.mapInArrow(_measure(totals, reported), "lang string, source string, part string, item binary, value long")
    # only the sums are spread over the tasks; a term's value comes from its one stripe
    values = measured.groupBy("lang", "source", "part", F.col("item").cast("string").alias("item")).agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = lambda part: values.where(F.col("part") == part).withColumn("rank", F.row_number().over(order))
    # ranked apart, so that terms beyond the reported ones are dropped before they are brought together
    return ranked("pair").unionByName(ranked("term").where(F.col("rank") <= reported))


def source_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources of a language write alike, and the words that mark each."""
    return source_divergence(read_table(spark, folder, "documents"))
