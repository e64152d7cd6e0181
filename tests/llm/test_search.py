import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shiftmetrics.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def by_brute_force(docs, items, top):
    """Score every document for every item, one by one."""
    counts = [(doc, Counter(TERM.findall(lowered(text)))) for doc, text in docs]
    counts = [(doc, c, c.total()) for doc, c in counts if c]
    n, total, found = len(counts), sum(c[2] for c in counts), []
    df = Counter(t for _, c, _ in counts for t in c)
    for item, text in items:
        asked, scored = set(TERM.findall(lowered(text))), []
        for doc, held, size in counts:
            m = 10 + 90 * size * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * held[t] // (1000 * held[t] + 8 * m)) for t in asked if t in held)
            scored += [(-score, doc)] if score > 0 else []
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def found(docs, items, **options):
    result = search.search(docs, items, **options)
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, result.collect()))


@pytest.mark.parametrize("block_terms", [200_000, 400])
def test_same_as_scoring_every_document(spark, data_dir, corpus, monkeypatch, block_terms):
    monkeypatch.setattr(search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(search, "CELLS", 3000)
    items = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")
    copies = corpus.where("doc_id % 7 = 0").withColumn("doc_id", F.col("doc_id") + 100_000)
    docs = corpus.union(copies)
    rows = lambda df, key: [(r[key], r.text) for r in df.collect()]
    assert found(docs, items) == by_brute_force(rows(docs, "doc_id"), rows(items, "item_id"), 10)


def test_ties_copies_and_odd_rows(spark, odd_docs):
    texts = ["red fox", "Red FOX", "red fox", "fox red!", "fox", "ÄRGER ärger", "no such thing", None, "", "--- ..."]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts * 4)], "doc_id long, text string, bag string, item long")
    items = [("a", "RED fox, red"), ("b", None), ("c", "?"), ("d", "ärger"), (None, "thing"), ("e", "fox"), ("e", "such")]
    want = by_brute_force([(i, t) for i, t in enumerate(texts * 4)], [("a", "red fox"), ("d", "ärger"), ("", "thing"), ("e", "fox such")], 3)
    got = search.search(docs, spark.createDataFrame(items, "item_id string, text string"), top=3).fillna("", ["item_id"])
    assert sorted(map(tuple, got.collect())) == want
    assert found(odd_docs, spark.createDataFrame([(1, "word")], "item_id long, text string"))[0][:3] == (1, 1, 3)


def test_empty_tables(spark, odd_docs):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert found(odd_docs.limit(0), items) == []
    assert found(odd_docs, items.limit(0)) == []
