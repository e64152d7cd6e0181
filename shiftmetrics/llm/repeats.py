"""Passages that repeat across documents: keep the first occurrence, cut the others.

A unit is any `width` normalised words in a row. Digests of units are grouped over the whole corpus, and
every occurrence but the one in the lowest document id is marked with its original offsets. Most units need
not be written out for that. Each holds a seed, some words from a place that the text itself selects (the
lowest hash among a few neighbours), so equal units hold equal seeds. Neighbouring seeds touch: where a row
of them stands just so in the document that had them first, the passage is known to repeat. Only the units
around other repeated seeds, at first occurrences and at the edges of repeats, are compared by digest.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.llm.words import mixed, powers, word_hashes
from shiftmetrics.plans.storage import checkpoint_root

WIDTH = 20
STEP = 0x2545F4914F6CDD1D
STEPS, BACK = powers(STEP, 1 << 15), powers(pow(STEP, -1, 1 << 64), 1 << 15)


def _digests(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Digests of runs of words [start, end)."""
    steps, back = (STEPS, BACK) if len(hashes) <= len(STEPS) else (powers(STEP, len(hashes)), powers(pow(STEP, -1, 1 << 64), len(hashes)))
    total = np.concatenate([[np.uint64(0)], np.cumsum(hashes * steps[: len(hashes)])])
    return mixed((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def seeds(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Digests and first words of a text's seeds: each `width` words in a row hold one, and no word lies between two."""
    size = width // 2 + 1
    if len(hashes) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    order = mixed(hashes[: len(hashes) - size + 1] + hashes[1 : len(hashes) - size + 2] * np.uint64(3))
    choices = np.lib.stride_tricks.sliding_window_view(order, width - size + 1)
    starts = np.unique(choices.argmin(axis=1) + np.arange(len(choices)))
    return _digests(hashes, starts, starts + size).view(np.int64), starts.astype(np.int32)


def _units_with(places: np.ndarray, width: int) -> np.ndarray:
    """First words of all units that hold a seed at one of these places."""
    return np.unique((places[:, None] - np.arange(width - width // 2)).ravel())


def compare_units(doc: int, data: bytes, found: np.ndarray, first_doc: np.ndarray, first_place: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """What a text's repeated seeds tell: passages that surely repeat, and units to compare by digest.

    found holds the digests of repeated seeds of this document, with the place where each stands first. Gives
    digest, start and length in code points, sure, again (the unit stood in this text before, without touching),
    later (a seed in it stood somewhere before) and the first document (its own for units).
    """
    hashes, first, last = word_hashes(data)
    size = width // 2 + 1
    digests, places = seeds(hashes, width)
    order = np.argsort(found)
    at = np.minimum(np.searchsorted(found, digests, sorter=order), len(found) - 1)
    known = found[order[at]] == digests
    places, first_doc, first_place = places[known].astype(np.int64), first_doc[order[at]][known], first_place[order[at]][known]
    shift = places - first_place
    later = (first_doc < doc) | (shift >= width)
    joined = later[1:] & later[:-1] & (first_doc[1:] == first_doc[:-1]) & (shift[1:] == shift[:-1]) & (np.diff(places) <= size)
    heads = np.flatnonzero(np.concatenate([later[:1], later[1:] & ~joined]))
    tails = np.flatnonzero(np.concatenate([later[:-1] & ~joined, later[-1:]]))
    long = places[tails] + size - places[heads] >= width
    heads, tails = heads[long], tails[long]
    sure_starts, sure_ends = places[heads], places[tails] + size

    starts = _units_with(places, width)
    starts = starts[(starts >= 0) & (starts + width <= len(hashes))]
    if len(heads):
        before = np.searchsorted(sure_starts, starts, side="right") - 1
        starts = starts[(before < 0) | (starts + width > np.maximum.accumulate(sure_ends)[before])]
    units = _digests(hashes, starts, starts + width).view(np.int64)
    _, earliest, which = np.unique(units, return_index=True, return_inverse=True)
    chars = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    begin, end = np.concatenate([sure_starts, starts]), np.concatenate([sure_ends, starts + width])
    begin, end = chars[first[begin]] - 1, chars[last[end - 1] - 1]
    sure = np.arange(len(begin)) < len(heads)
    return (np.concatenate([np.zeros(len(heads), np.int64), units]), begin.astype(np.int32), (end - begin).astype(np.int32), sure,
            np.concatenate([np.ones(len(heads), bool), starts >= starts[earliest][which] + width]),
            np.concatenate([np.ones(len(heads), bool), np.isin(starts, _units_with(places[later], width))]),
            np.concatenate([first_doc[heads], np.full(len(starts), doc)]))


def _in_batches(rows_of: Callable, names: list[str]) -> Callable:
    """A function for mapInArrow: the arrays that `rows_of` gives for each input row, in batches of moderate size."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, held = [], 0
            for doc, *values in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                arrays = rows_of(doc, *values)
                parts.append((np.full(len(arrays[0]), doc), *arrays))
                held += len(arrays[0])
                if held > 50_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names)
                    parts, held = [], 0
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names)

    return run


def find_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Passages to remove: doc_id, start, end (code points, end exclusive) and first_doc_id.

    docs needs doc_id and text; other columns are ignored. Every run of `width` words or more (3 at least) is
    marked that also stands in a document with a lower id, named by first_doc_id, or earlier in its own.
    Overlapping ones are joined. White space and the case of A-Z don't count. Null, empty and shorter texts
    have none. Rows that share an id are one document. Needs a checkpoint folder that all machines share.
    """
    root = f"{checkpoint_root(docs.sparkSession)}/repeats-{uuid.uuid4().hex}"

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{root}/{name}")
        return docs.sparkSession.read.parquet(f"{root}/{name}")

    texts = docs.where("doc_id is not null and text is not null").selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text")
    chosen = texts.mapInArrow(_in_batches(lambda doc, text: seeds(word_hashes(text.as_py())[0], width), ["doc_id", "digest", "place"]), "doc_id long, digest long, place int")
    # Both tables of repeated digests are written out, so that the joins have plain shuffles on both sides and can
    # split a digest that stands in very many places.
    common = chosen.groupBy(F.col("digest").alias("common")).agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "place")).alias("first"))
    common = stored(common.where("times > 1").selectExpr("common", "first.doc_id first_doc", "first.place first_place"), "seeds")
    seed = F.struct("common", "first_doc", "first_place")
    repeated = chosen.select("doc_id", "digest").join(common, F.col("digest") == F.col("common")).groupBy("doc_id").agg(F.collect_list(seed).alias("seeds"))

    def compare(doc: int, text: pa.Scalar, found: pa.Scalar) -> tuple[np.ndarray, ...]:
        return compare_units(doc, text.as_py(), *(found.values.field(i).to_numpy() for i in range(3)), width)

    names = ["doc_id", "digest", "start", "length", "sure", "again", "later", "first_doc_id"]
    schema = "doc_id long, digest long, start int, length int, sure boolean, again boolean, later boolean, first_doc_id long"
    units = stored(texts.join(repeated, "doc_id").mapInArrow(_in_batches(compare, names), schema), "units")
    shared = units.where("not sure").groupBy(F.col("digest").alias("shared")).agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest"))
    shared = stored(shared.where("lowest < highest").drop("highest"), "shared")
    compared = (units.where("later and not sure").join(shared, F.col("digest") == F.col("shared"), "left").where("again or doc_id > lowest")
                .withColumn("first_doc_id", F.coalesce("lowest", "doc_id")))
    columns = ["doc_id", "start", (F.col("start") + F.col("length")).alias("end"), "first_doc_id"]
    marked = units.where("sure").select(*columns).unionByName(compared.select(*columns))
    in_order = Window.partitionBy("doc_id").orderBy("start")
    apart = F.col("start") > F.coalesce(F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    passages = marked.withColumn("apart", apart.cast("long")).withColumn("passage", F.sum("apart").over(in_order))
    return passages.groupBy("doc_id", "passage").agg(
        F.min("start").cast("long").alias("start"), F.max("end").cast("long").alias("end"), F.min("first_doc_id").alias("first_doc_id")).drop("passage")


def remove_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """docs without the passages that `find_repeats` marks, with `kept`: (start, end) of what stays in the original."""
    spans = find_repeats(docs, width).groupBy(F.col("doc_id").alias("cut_id")).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    cuts = F.coalesce(spans["cuts"], F.array().cast("array<struct<start: long, end: long>>"))
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(cuts, lambda c: c["end"]))
    ends = F.concat(F.transform(cuts, lambda c: c["start"]), F.array(F.char_length("text").cast("long")))
    kept = F.filter(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda k: k["start"] < k["end"])
    text = F.when(F.size(cuts) > 0, F.array_join(F.transform(kept, lambda k: F.substring("text", k["start"] + 1, k["end"] - k["start"])), "")).otherwise(F.col("text"))
    joined = docs.join(spans, docs["doc_id"] == spans["cut_id"], "left")
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns if c != "kept"), kept.alias("kept"))
