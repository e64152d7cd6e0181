"""Near-duplicate documents, by a chosen-path join of their shingle sets.

Documents with equal sets fall together first. Of the others, each is reduced to the least elements of
its set under many hashes; two sets have the same least element with a probability equal to their
similarity. In each of several independent trees, documents are branched by the first such element, and
by a second one where a node is still large. Small nodes are compared exhaustively on sketches. What
looks alike there meets again on its full sets, where links are confirmed, and linked documents form
components. Of 8 trees, a pair at 0.8 is missed by all 3 times in a million after one branching and 3
times in 10,000 after two.

A node that is still large holds documents that share much of their text: copies of one text, or texts
around one boilerplate. Such crowded nodes are dealt at random into small ones, anew in every tree, which
connects copies without comparing all pairs of them. Then nodes of different trees that hold mostly the same
documents are put together, and an exact join of full sets finds every link between documents there that are
not connected yet. Only links leave a task, and no more than connect its documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.llm.words import mixed, word_hashes
from shiftmetrics.plans.storage import checkpoint_root

TREES, HASHES, SKETCH = 8, 160, 96
NODE = 128
#: Small nodes of a crowded one in which a document is compared on its full set before the exact join.
DEALS = 3
#: Elements of sets, and elements that a set counts for at least, in a slice of a crowded group.
SLICE, LEAST = 1 << 20, 1 << 8
#: Far below the threshold of similarity: estimates from a sketch miss by 0.04 on average.
ROUGHLY = 0.62
FACTORS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(data: bytes, width: int = 2) -> np.ndarray:
    """The set of `width`-word shingles as sorted hashes; a shorter text is one shingle, an empty one none."""
    hashes = word_hashes(data)[0]
    width = min(width, max(len(hashes), 1))
    total = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for i in range(width):
        total = mixed(total + hashes[i : i + len(total)])
    return np.unique(total)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Is the intersection of two sets at least `percent` of their union?"""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    merged = np.concatenate([a, b])
    merged.sort(kind="stable")
    both = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return 100 * both >= percent * (len(merged) - both) > 0


def binaries(rows: np.ndarray) -> pa.Array:
    """A column of the bytes of each row of a matrix."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """The opposite of `binaries`."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """A row per document: set size, digest of the set, and its least element under each hash, as 32 bits."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, least = [], np.full((len(batch), HASHES), 2**64 - 1, np.uint64)
            for text, lowest in zip(batch.column(1), least):
                own = shingles(text.as_py() or b"", width)
                for part in np.array_split(own, len(own) // 1024 + 1) if len(own) else []:
                    np.minimum(lowest, (part[:, None] * FACTORS).min(axis=0), out=lowest)
                digest = (mixed(own).sum(dtype=np.uint64), mixed(own ^ np.uint64(0x5555)).sum(dtype=np.uint64))
                rows.append((len(own), *np.array(digest, np.uint64).view(np.int64).tolist()))
            counts = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, binaries(mixed(least).astype(np.uint32))], ["doc_id", "n_shingles", "digest_a", "digest_b", "least"])

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text")
    return texts.mapInArrow(sign, "doc_id long, n_shingles long, digest_a long, digest_b long, least binary")


def whole_runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by `key`, regrouped so that no key's rows are parted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy()
        same = int(np.searchsorted(keys, keys[-1])) if not held or keys[-1] != held[0].column(key)[0].as_py() else 0
        if same or (held and keys[-1] != held[0].column(key)[0].as_py()):
            yield pa.Table.from_batches([*held, batch.slice(0, same)])
            held = []
        held.append(batch.slice(same))
    if held:
        yield pa.Table.from_batches(held)


def look_alikes(ids: np.ndarray, sizes: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """For each document of a small node, the least id among those it is linked with by similar-looking pairs."""
    close = np.minimum(sizes[:, None], sizes) >= 0.78 * np.maximum(sizes[:, None], sizes)
    linked = close & ((sketches[:, None] == sketches).mean(axis=2) >= ROUGHLY)
    labels, before = ids, None
    while before is None or (labels != before).any():
        before, labels = labels, np.where(linked, labels, labels.max()).min(axis=1)
    return labels


def in_nodes(table: pa.Table, starts: np.ndarray, ends: np.ndarray, crowded: np.ndarray) -> pa.RecordBatch:
    """(doc_id, n_shingles, label, node) of the documents in these ranges of rows that look like another one there, or are crowded."""
    ids, sizes, sketches = table.column("doc_id").to_numpy(), table.column("n_shingles").to_numpy(), matrix(table.column("sketch"), np.uint8, SKETCH)
    nodes = mixed(mixed(table.column("k0").to_numpy().view(np.uint64)) + table.column("k1").to_numpy().view(np.uint64)).view(np.int64)
    chosen, labels, packed = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
    for a, b, full in zip(starts.tolist(), ends.tolist(), crowded.tolist()):
        found = look_alikes(ids[a:b], sizes[a:b], sketches[a:b])
        _, place, counts = np.unique(found, return_inverse=True, return_counts=True)
        keep = np.flatnonzero((counts[place] > 1) | full)
        chosen.append(a + keep)
        labels.append(found[keep])
        packed.append(np.full(len(keep), full))
    rows = np.concatenate(chosen)
    columns = [pa.array(c) for c in (ids[rows], sizes[rows], np.concatenate(labels))]
    return pa.RecordBatch.from_arrays([*columns, pa.array(nodes[rows], mask=~np.concatenate(packed))], ["doc_id", "n_shingles", "label", "node"])


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return starts, np.append(starts[1:], len(keys))


def tree_groups(signed: DataFrame) -> DataFrame:
    """Documents that look like others in a node of some tree: doc_id, n_shingles, label (the same for what may be alike) and node, if it is crowded.

    Nodes are dealt out by range, which splits one that holds many rows over tasks.
    """

    def branch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least, ids = matrix(batch.column(2), np.uint32, HASHES).astype(np.uint64), batch.column(0).to_numpy().view(np.uint64)
            sketch = binaries(least[:, :SKETCH].astype(np.uint8))
            for tree in range(TREES):
                first, second = (mixed(least[:, 2 * tree + i] + np.uint64(tree << 32)).view(np.int64) for i in (0, 1))
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], sketch, *(pa.array(c) for c in (first, second, mixed(ids + np.uint64(tree)).view(np.int64)))], ["doc_id", "n_shingles", "sketch", "k0", "k1", "deal"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "k0"):
            k0, k1 = table.column("k0").to_numpy(), table.column("k1").to_numpy()
            nodes = []
            for a, b in zip(*runs(k0)):
                if b - a <= NODE:
                    nodes.append((a, b, False))
                    continue
                for c, d in zip(*(a + cut for cut in runs(k1[a:b]))):
                    nodes += [(i, min(i + NODE, d), d - c > NODE) for i in range(c, d, NODE)]
            starts, ends, crowded = np.array(nodes).T
            some = (ends - starts > 1) | (crowded > 0)
            yield in_nodes(table, starts[some], ends[some], crowded[some] > 0)

    order = ["k0", "k1", "deal"]
    rows = signed.select("doc_id", "n_shingles", "least").mapInArrow(branch, "doc_id long, n_shingles long, sketch binary, k0 long, k1 long, deal long")
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, "doc_id long, n_shingles long, label long, node long")


def candidate_groups(found: DataFrame) -> DataFrame:
    """(doc_id, labels) from `tree_groups`: under equal labels stand the documents to compare on their full sets."""
    labels = found.groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("node").isNull(), F.col("label"))).alias("own"), F.collect_set(F.when(F.col("node").isNotNull(), F.col("label"))).alias("dealt"))
    return labels.select("doc_id", F.array_union("own", F.slice(F.array_sort("dealt"), 1, DEALS)).alias("labels"))


def confirmed_links(docs: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of similar documents: of all that share a label, enough to connect what is linked."""

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, parts = None, []
        for batch in batches:
            links = []
            for label, doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if label != last:
                    last, parts = label, []
                own, apart, joined = shingles(text.as_py() or b"", width), [], []
                for part in parts:
                    other = next((i for i, held in part if similar(held, own, percent)), None)
                    if other is None:
                        apart.append(part)
                    else:
                        links.append((other, doc))
                        joined += part
                parts = [*apart, [*joined, (doc, own)]]
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text")
    asked = groups.select(F.col("doc_id").alias("asked_id"), "labels")
    rows = texts.join(asked, F.col("doc_id") == F.col("asked_id")).select(F.explode("labels").alias("label"), "doc_id", "text")
    return rows.repartition("label").sortWithinPartitions("label", "doc_id").mapInArrow(confirm, "a long, b long").distinct()


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def joining_links(sets: list[np.ndarray], parts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Places of similar sets in different parts: every two parts with such a pair get connected.

    Every set is put in the same order, rare elements first. If two sets are similar, the first element
    they share stands near the start of both, and nearer in the smaller one. So sets meet by these
    elements, which are seldom those of a boilerplate, and are compared as a whole.
    """
    sizes, parts = np.array([len(s) for s in sets]), np.unique(parts, return_inverse=True)[1]
    starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sets)), sizes)
    _, elements, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(times), np.int64)
    rank[np.argsort(times, kind="stable")] = np.arange(len(times))
    elements = np.sort(owner * len(times) + rank[elements]) - owner * len(times)
    size, left = sizes[owner], (starts + sizes)[owner] - np.arange(len(owner))  # a pair can't share more than is left from its first common element
    shared = np.sort(times)[elements] > 1
    small = np.flatnonzero(shared & ((100 + percent) * left >= 2 * percent * size))
    small = small[np.argsort(elements[small], kind="stable")]
    first = np.searchsorted(elements[small], np.arange(len(times) + 1))
    asking = np.flatnonzero(shared & (100 * left >= percent * size) & (np.diff(first)[elements] > 0))
    bounds = np.searchsorted(asking, np.append(starts, len(owner)))
    links, marked = [], np.zeros(len(times), np.int64)
    for x in np.flatnonzero(np.diff(bounds)).tolist():
        asked = asking[bounds[x] : bounds[x + 1]]
        low, high = first[elements[asked]], first[elements[asked] + 1]
        met, at = small[ranges(low, high - low)], np.repeat(asked, high - low)
        apart = parts[owner[met]] != parts[x]
        met, at = met[apart], at[apart]
        fits = (size[met] <= sizes[x]) & (100 * size[met] >= percent * sizes[x]) & ((100 + percent) * np.minimum(left[met], left[at]) >= percent * (size[met] + sizes[x]))
        others = np.unique(owner[met[fits]])
        if not len(others):
            continue
        own = elements[starts[x] : starts[x] + sizes[x]]
        marked[own] = 1
        both = np.add.reduceat(marked[elements[ranges(starts[others], sizes[others])]], np.cumsum(sizes[others]) - sizes[others])
        marked[own] = 0
        for y in others[100 * both >= percent * (sizes[others] + sizes[x] - both)].tolist():
            if parts[y] != parts[x]:
                links.append((x, y))
                parts[parts == parts[y]] = parts[x]
    return links


def crowded_blocks(crowded: DataFrame, near: DataFrame) -> DataFrame:
    """(asked_id, part, blocks): any two documents of a group of crowded nodes share a block, unless they are connected already.

    crowded holds doc_id, n_shingles and node; near the components found so far. Nodes are in one group if at
    least half of the larger one's documents are in both. A group is cut into slices of bounded size, and a
    block is two slices. Documents of its largest part only meet the others.
    """
    sizes = crowded.groupBy("node").count()
    nodes = crowded.groupBy("doc_id").agg(F.array_sort(F.collect_set("node")).alias("nodes"))
    both = nodes.select(F.explode(F.expr("transform(slice(nodes, 2, size(nodes) - 1), (b, i) -> struct(nodes[i] a, b))")).alias("next")).groupBy("next.a", "next.b").agg(F.count("*").alias("both"))
    alike = both.join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b").where("2 * both >= greatest(size_a, size_b)")
    groups = components(alike.select("a", "b")).toDF("grouped", "found_group")
    docs = crowded.join(groups, F.col("node") == F.col("grouped"), "left").select(
        "doc_id", F.greatest("n_shingles", F.lit(LEAST)).alias("weight"), F.coalesce("found_group", "node").alias("group")).distinct()
    docs = docs.join(near.toDF("near_id", "found_part"), F.col("doc_id") == F.col("near_id"), "left").select("doc_id", "weight", F.coalesce("found_part", "doc_id").alias("part"), "group").checkpoint()
    parts = docs.groupBy("group", "part").agg(F.sum("weight").alias("weight"))
    core = parts.groupBy(F.col("group").alias("of_group")).agg(F.max(F.struct("weight", "part")).alias("core"), F.sum("weight").alias("total")).where("total > core.weight")
    core = core.selectExpr("of_group", "core.part core", f"ceil(core.weight / {SLICE}) inner", f"ceil((total - core.weight) / {SLICE}) outer")
    own = F.expr("if(part = core, outer + pmod(xxhash64(doc_id), inner), pmod(xxhash64(doc_id), outer))")
    sliced = docs.join(core, F.col("group") == F.col("of_group")).withColumn("own", own)
    others = "filter(sequence(0, if(part = core, outer, outer + inner) - 1), i -> i <> own)"
    return sliced.selectExpr("doc_id asked_id", "part", f"transform({others}, i -> xxhash64(group, least(i, own), greatest(i, own))) blocks")


def links_between(docs: DataFrame, asked: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of similar documents in different parts, of all that share one of the blocks in asked (asked_id, part, blocks)."""

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "block"):
            ids, parts = table.column("doc_id").to_numpy(), table.column("part").to_numpy()
            for a, b in zip(*runs(table.column("block").to_numpy())):
                sets = [shingles(text.as_py() or b"", width) for text in table.column("text").slice(a, b - a)]
                links = np.array(joining_links(sets, parts[a:b], percent), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(ids[a:b][side]) for side in links.T], ["a", "b"])

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text")
    rows = texts.join(asked, F.col("doc_id") == F.col("asked_id")).select(F.explode("blocks").alias("block"), "doc_id", "part", "text")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(meet, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) of every linked document, the component being its smallest id.

    Each round links all neighbours of a document to the smallest one, first the larger and then the
    smaller neighbours, until every document is linked to its component alone. Minima are combined
    before the shuffle, so a document with very many links is no hot key.
    """
    edges, state = links.selectExpr("greatest(a, b) a", "least(a, b) b").where("a <> b").distinct().checkpoint(), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("u")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, F.col("a") == F.col("u")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        small = large.join(least, F.col("a") == F.col("u")).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.union(least.select("u", "m")).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
        state = now


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    docs needs doc_id and text; other columns are ignored. Documents are linked if their sets of
    `width`-word shingles (A-Z as a-z, words ending at ASCII white space) share at least `percent`
    of their union. Returns doc_id, n_shingles, component_id (the smallest id that can be reached)
    and kept (whether that is its own). A null or empty text is linked with nothing. Needs a
    checkpoint folder that all machines share.
    """
    checkpoint_root(docs.sparkSession)
    signed = signatures(docs, width).checkpoint()
    full = signed.where("n_shingles > 0 and doc_id is not null")
    digest = ["n_shingles", "digest_a", "digest_b"]
    firsts = full.groupBy(*digest).agg(F.min("doc_id").alias("first_id"))
    leaders = full.join(firsts.select("first_id"), F.col("doc_id") == F.col("first_id"), "left_semi")
    found = tree_groups(leaders).checkpoint()
    near = components(confirmed_links(docs, candidate_groups(found), width, percent))
    blocks = crowded_blocks(found.where("node is not null"), near)
    links = near.toDF("a", "b").union(links_between(docs, blocks, width, percent))
    groups = components(links).withColumnRenamed("doc_id", "linked_id")
    classes = firsts.join(groups, F.col("first_id") == F.col("linked_id"), "left").select(*digest, F.coalesce("component_id", "first_id").alias("component_id"))
    members = signed.select("doc_id", *digest).join(classes, digest, "left")
    group = F.coalesce("component_id", "doc_id")
    return members.select("doc_id", "n_shingles", group.alias("component_id"), F.coalesce(F.col("doc_id") == group, F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """docs without near-duplicates: of each group the document with the smallest id stays."""
    extra = group_near_duplicates(docs, width, percent).where("not kept").select(F.col("doc_id").alias("extra_id"))
    return docs.join(extra, docs["doc_id"] == extra["extra_id"], "left_anti")
