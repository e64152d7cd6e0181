"""Document fingerprints: a Merkle tree over the sections and paragraphs of a text.

Blank lines part sections and line ends part paragraphs; a paragraph's leaves are pieces of fixed
length. Every node's digest covers its children, so equal roots mean equal texts, and where two
trees differ the differing branches lead to the edit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE_CHARS = 32
BLOCK_DOCS = 1024
MAX_BLOCKS = 1 << 16


def tree(text: Column, piece_chars: int = PIECE_CHARS) -> Column:
    """Sections of a text, each with its digest and its paragraphs' digests and leaves."""
    leaves = lambda paragraph: F.transform(F.regexp_extract_all(paragraph, F.lit(f"(?s).{{1,{piece_chars}}}"), F.lit(0)), lambda piece: F.xxhash64(piece))
    node = lambda paragraph: F.transform(F.array(leaves(paragraph)), lambda own: F.struct(F.xxhash64(F.size(own), own).alias("digest"), own.alias("leaves")))[0]
    section = lambda part: F.transform(F.array(F.transform(F.split(part, "\n"), node)), lambda own: F.struct(
        F.xxhash64(F.size(own), F.transform(own, lambda p: p["digest"])).alias("digest"), own.alias("paragraphs")))[0]
    return F.transform(F.split(text, "\n\n"), section)


def written(sections: Column) -> Column:
    """A tree as a string: the root, then each section's digest and its paragraphs' digests."""
    digests = lambda nodes: F.transform(nodes, lambda n: F.lpad(F.lower(F.hex(n["digest"])), 16, "0"))
    branch = F.transform(sections, lambda s: F.concat(F.lpad(F.lower(F.hex(s["digest"])), 16, "0"), F.lit("("), F.array_join(digests(s["paragraphs"]), ","), F.lit(")")))
    return F.concat(F.md5(F.array_join(digests(sections), ",")), F.lit(":"), F.array_join(branch, ";"))


def leaves(sections: Column) -> Column:
    """Distinct leaf digests of a tree."""
    return F.array_distinct(F.flatten(F.transform(sections, lambda s: F.flatten(F.transform(s["paragraphs"], lambda p: p["leaves"])))))


def likeness(a: Column, b: Column) -> Column:
    """Share of leaves that two sets of leaves have in common, from 0 to 1; two empty sets are alike."""
    return F.coalesce(F.try_divide(2.0 * F.size(F.array_intersect(a, b)), (F.size(a) + F.size(b)).cast("double")), F.lit(1.0))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Where tree b differs from tree a: (section, paragraph) numbers from 0, through differing branches only."""
    inner = lambda s, i: F.filter(
        F.transform(s["paragraphs"], lambda p, j: F.when(~F.coalesce(p["digest"] == F.get(F.get(a, i)["paragraphs"], j)["digest"], F.lit(False)), F.struct(i.alias("section"), j.alias("paragraph")))),
        lambda x: x.isNotNull(),
    )
    none = F.array().cast("array<struct<section: int, paragraph: int>>")
    return F.flatten(F.transform(b, lambda s, i: F.when(F.coalesce(s["digest"] == F.get(a, i)["digest"], F.lit(False)), none).otherwise(inner(s, i))))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Each document with `next`, the given columns of the one after it by falling doc_id.

    The last is followed by the first. Documents are cut into at most MAX_BLOCKS ranges of ids, each
    of which also gets the first document of the range after it, so that one shuffle is enough and
    no task sees all ids. Rows with the same id follow each other in a fixed order; null ids come last.
    """
    size = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    low, high, count = size[0] or 0, size[1] or 0, size[2]
    blocks = min(MAX_BLOCKS, count // BLOCK_DOCS + 1)
    width = (float(high) - float(low) + 1.0) / blocks
    block = lambda i: F.coalesce(F.floor((F.lit(float(high)) - i.cast("double")) / width).cast("int"), F.lit(blocks + 1))
    firsts = docs.groupBy(block(F.col("doc_id")).alias("first_block")).agg(F.max("doc_id").alias("first_id"))
    in_order = Window.orderBy("first_block")  # over at most MAX_BLOCKS + 1 rows
    last = F.max("first_block").over(Window.partitionBy())
    firsts = firsts.select("first_id", "first_block", F.coalesce(F.lag("first_block").over(in_order), last).alias("block_before"))
    same = docs["doc_id"].eqNullSafe(firsts["first_id"])
    placed = docs.join(F.broadcast(firsts), same, "left").select(
        *(docs[c] for c in docs.columns),
        F.explode(F.array_compact(F.array(
            F.struct(block(docs["doc_id"]).alias("block"), F.lit(0).alias("follows")),
            F.when(F.col("first_block").isNotNull(), F.struct(F.col("block_before").alias("block"), F.lit(1).alias("follows"))),
        ))).alias("place"),
    )
    ordered = Window.partitionBy("place.block").orderBy("place.follows", F.col("doc_id").desc_nulls_last(), *(F.xxhash64(c) for c in columns[:1]))
    return placed.withColumn("next", F.lead(F.struct(*columns)).over(ordered)).where("place.follows = 0").drop("place")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited text, and how alike they are.

    docs needs doc_id and text; other columns are ignored. The edit puts the start of the next
    document (by falling id) in place of the last third of a text. Returns doc_id, n_chars,
    edited_text, fingerprint, edited_fingerprint, near_edited, near_next and changed, the paragraphs
    that the edit touched. A null text counts as empty; repeated rows give repeated results.
    """
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(own, ["text"])
    n = F.char_length("text")
    k = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - k), F.substring("next.text", F.lit(1), k))
    trees = pairs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited_text"), tree(F.col("text")).alias("a"), tree(edited).alias("b"), leaves(tree(F.col("next.text"))).alias("next_leaves"))
    sets = trees.select("*", leaves(F.col("a")).alias("own_leaves"), leaves(F.col("b")).alias("edited_leaves"))
    return sets.select(
        "doc_id", "n_chars", "edited_text", written(F.col("a")).alias("fingerprint"), written(F.col("b")).alias("edited_fingerprint"),
        likeness(F.col("own_leaves"), F.col("edited_leaves")).alias("near_edited"),
        likeness(F.col("own_leaves"), F.col("next_leaves")).alias("near_next"),
        changed_paragraphs(F.col("a"), F.col("b")).alias("changed"),
    )
