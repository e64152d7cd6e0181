"""Ranked lexical search of a fixed set of items among all documents.

Only the terms of the items matter to a score, besides a document's length. So every text is reduced
to a bag: how often it holds each of those terms. Documents with equal bags and equal length classes
score alike for every item; they are found by hash and compared in full, scored once, and written out
again, by ascending id, only for the classes that reach an item's results.

Items are taken in blocks of a bounded number of terms. What the tasks get to know about a block (its
terms, their weights and their items) therefore has a fixed size limit, however many items there are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.plans.storage import checkpoint_root

BLOCK_TERMS = 200_000
CELLS = 1 << 21
#: Keeps letters, digits and all bytes of characters beyond ASCII; A-Z become a-z, the rest parts terms.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(data: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return data.translate(TERM_BYTES).split()


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, terms): the distinct terms of every item that has any. Rows with the same item_id make one item."""

    def take(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([sorted(set(terms(text.as_py() or b""))) for text in batch.column(1)], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["item_id", "terms"])

    texts = items.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    rows = texts.mapInArrow(take, f"item_id {items.schema['item_id'].dataType.simpleString()}, terms array<binary>")
    return rows.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0)


def bags(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """(doc_id, n_terms, bag) of every document: its number of terms, and pairs of a vocabulary term's number and count."""
    number = {term: i for i, term in enumerate(vocabulary)}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, packed = [], []
            for text in batch.column(1):
                found = terms(text.as_py() or b"")
                held = Counter(map(number.get, found))
                held.pop(None, None)
                sizes.append(len(found))
                packed.append(np.array(sorted(held.items()), "<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "n_terms", "bag"])

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text")
    return texts.mapInArrow(count, "doc_id long, n_terms long, bag binary")


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms and counts of a column of bags in a row, and the number of terms of each bag."""
    packed = column.to_pylist()
    pairs = np.frombuffer(b"".join(packed), "<u4").reshape(-1, 2).astype(np.int64)
    return pairs[:, 0], pairs[:, 1], np.array([len(p) // 8 for p in packed], np.int64)


def document_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of a vocabulary of this size occurs."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(_unpacked(batch.column(0))[0], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "n"])

    total = np.zeros(size, np.int64)
    for term, n in counted.select("bag").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        total[term] = n
    return total


def leading(items: np.ndarray, scores: np.ndarray, rows: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Positions of each item's first `top` entries by falling score, then rising id."""
    order = np.lexsort((rows, ids, -scores, items))
    starts = np.flatnonzero(np.diff(items[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < top]


def best_classes(classes: DataFrame, weights: np.ndarray, holders: list[np.ndarray], n_items: int, top: int) -> DataFrame:
    """The `top` classes of every item by falling score and rising first_id: item, score, first_id, long_class, bag.

    classes has first_id, long_class and bag; holders lists the items of each term. Each task keeps its own leaders only.
    """
    spread = np.array([len(h) for h in holders], np.int64)
    firsts, flat = np.cumsum(spread) - spread, np.concatenate(holders)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64) for _ in range(4)] + [np.zeros(0, object)]
        step = max(CELLS // n_items, 1)
        for batch in (b.slice(at, step) for b in batches for at in range(0, len(b), step)):
            ids, lengths = (batch.column(i).to_numpy() for i in (0, 1))
            term, tf, sizes = _unpacked(batch.column(2))
            owner = np.repeat(np.arange(len(batch)), sizes)
            value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * lengths[owner]))
            total = np.zeros(len(batch) * n_items, np.int64)
            for part in np.array_split(np.arange(len(term)), spread[term].sum() // CELLS + 1):
                n = spread[term[part]]
                inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                cell = np.repeat(owner[part], n) * n_items + flat[np.repeat(firsts[term[part]], n) + inner]
                np.add.at(total, cell, np.repeat(value[part], n))
            total = total.reshape(len(batch), n_items)
            if len(batch) > top:  # whatever scores below an item's first `top` rows cannot lead it
                least = np.partition(total, len(batch) - top, axis=0)[len(batch) - top]
                row, item = np.nonzero((total >= least) & (total > 0))
            else:
                row, item = np.nonzero(total)
            bags_of = np.array(batch.column(2).to_pylist(), object)
            found = [item, total[row, item], ids[row], lengths[row], bags_of[row]]
            kept = [np.concatenate(pair) for pair in zip(kept, found)]
            first = leading(kept[0], kept[1], kept[3], kept[2], top)
            kept = [k[first] for k in kept]
        yield pa.RecordBatch.from_arrays([*(pa.array(k) for k in kept[:4]), pa.array(kept[4], pa.binary())], ["item", "score", "first_id", "long_class", "bag"])

    leaders = classes.select("first_id", "long_class", "bag").mapInArrow(score, "item long, score long, first_id long, long_class long, bag binary")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "first_id", "long_class", "bag")
    return leaders.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top).drop("place")


def _search_block(docs: DataFrame, block: DataFrame, top: int) -> DataFrame:
    """Results for one block of items, as `search`."""
    asked = block.select("item_id", "terms").collect()
    vocabulary = sorted({bytes(t) for _, found in asked for t in found})
    number = {term: i for i, term in enumerate(vocabulary)}
    owners = np.array([(number[bytes(t)], i) for i, (_, found) in enumerate(asked) for t in found], np.int64)
    owners = owners[np.argsort(owners[:, 0], kind="stable")]
    holders = np.split(owners[:, 1], np.flatnonzero(np.diff(owners[:, 0])) + 1)

    counted = bags(docs, vocabulary).where("n_terms > 0").checkpoint()
    n_docs, n_terms = counted.agg(F.count("*"), F.sum("n_terms")).first()
    frequencies = document_frequencies(counted, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequencies.tolist()], np.int64)

    held = counted.where(F.length("bag") > 0).select("doc_id", "bag", F.expr(f"10 + (90 * n_terms * {n_docs}L) div {n_terms or 1}L").alias("long_class"))
    classes = held.groupBy("long_class", "bag").agg(F.min("doc_id").alias("first_id"))
    best = best_classes(classes, weights, holders, len(asked), top).checkpoint()

    alike, mark = ["long_class", "bag"], F.xxhash64("long_class", "bag").alias("mark")
    wanted = F.broadcast(best.select(mark).distinct())  # eight bytes for each of at most `top` classes an item
    members = held.withColumn("mark", mark).join(wanted, "mark", "left_semi").select("doc_id", *alike)
    by_id = Window.partitionBy(*alike).orderBy("doc_id")
    members = members.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= top)
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id", "place")
    ranked = best.select("item", "score", *alike).join(members, alike).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)
    names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(asked)], f"item long, item_id {block.schema['item_id'].dataType.simpleString()}")
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The `top` highest-scoring documents of every item.

    docs needs doc_id and text, items item_id and text; other columns are ignored. Terms are runs of
    letters, digits and characters beyond ASCII, with A-Z as a-z. A term counts more the fewer documents
    have it, the more often the document does, and the shorter the document is; scores are whole numbers.
    Returns item_id, rank (from 1), doc_id and score, equal scores by ascending doc_id. Documents without
    a term of the item, null and empty texts are never found; an item without terms or matches has no rows.
    Rows with the same item_id make one item with all their terms; a repeated document can be found as often
    as it stands in the table. Needs a checkpoint folder that all machines share.
    """
    checkpoint_root(docs.sparkSession)
    asked = item_terms(items)
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS)
    found = [_search_block(docs, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i), top) for i in range(blocks)]
    if not found:
        return docs.sparkSession.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, found)
