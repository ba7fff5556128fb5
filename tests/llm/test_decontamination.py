"""Benchmark passages in documents, against a plain search on small made-up texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from isolake.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _search(docs, items, size):
    windows = {}
    for i, text in items:
        w = _words(text)
        n = min(len(w), size)
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add(i)
    out = []
    for i, text in docs:
        w, places, found = _words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if group := windows.get(tuple(w[k : k + n])):
                    places |= set(range(k, k + n))
                    found |= group
        out.append((i, len(w), sorted(places), sorted(found)))
    return sorted(out)


def _found(docs, items, size):
    rows = decontamination.benchmark_spans(docs, items, size).collect()
    return sorted((r.doc_id, r.n_words, [p for s in r.spans for p in range(s.start, s.end)], r["items"]) for r in rows)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 10])
def test_spans_equal_a_plain_search(spark, monkeypatch, size):
    monkeypatch.setattr(decontamination, "PIECE", 20)
    rng = random.Random(size)
    text = lambda n: "".join(rng.choice(["a", "B", "é", "x1"]) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    docs = [(i, text(rng.choice([0, 1, 3, 12, 90]))) for i in range(60)] + [(90, None), (91, ""), (92, "a b"), (92, "a b"), (92, "é")]
    items = [(i, text(rng.choice([0, 2, 9, 12, 30]))) for i in range(6)] + [(7, None), (8, "a b"), (9, "a b")]
    d = spark.createDataFrame(docs, "doc_id long, text string")
    assert _found(d, spark.createDataFrame(items, "item_id long, text string"), size) == _search(docs, items, size)


def test_a_large_set_is_searched_in_slices(spark, monkeypatch):
    docs, items = [(1, "one two three four five six"), (2, "seven")], [(1, "two three four"), (2, "five six one"), (3, "six")]
    monkeypatch.setattr(decontamination, "SET_BYTES", 150)
    d, i = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert _found(d, i, 3) == _search(docs, items, 3)


def test_nothing_is_hit_without_items_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert _found(docs, items.limit(0), 3) == [(1, 3, [], [])]
    assert _found(docs.limit(0), items, 3) == []


def test_passages_go_and_documents_that_are_mostly_passages(spark):
    docs = spark.createDataFrame([
        (1, "Before: THE quick, brown fox (jumps) after that, more.", 1, "x"), (2, "the quick brown fox jumps", 2, "y"), (3, None, 3, None), (4, "", 4, "z")],
        "doc_id long, text string, n_words int, spans string")
    items = spark.createDataFrame([(7, "the quick brown fox jumps")], "item_id long, text string")
    out = decontamination.without_benchmark(docs, items, size=5, max_share=0.6)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect()), key=lambda r: r[0]) == [(1, "Before) after that, more.", 1, "x"), (3, None, 3, None), (4, "", 4, "z")]


def test_the_scan_uses_no_python(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    found = decontamination.benchmark_spans(docs, docs.select(F.col("doc_id").alias("item_id"), "text"))
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
