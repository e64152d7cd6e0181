"""Quality rules: gradient-boosted trees over document statistics decide which texts to keep.

The trees learn from labelled documents, at most `max_labels` of them. They are stored as flat node
arrays, so that a batch of documents is scored by a few array lookups. Chosen statistics may only
lower the score as they rise (symbols, repeated lines, repeated phrases), whatever the labels say.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
#: Exact counts of a text, then what the trees see.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("words", "word_length", "symbols", "dup_lines", "repeats", "capitals", "digits", "distinct", "marks", "line_words")
#: -1: a higher value may only lower the score.
TRENDS = (0, 0, -1, -1, -1, 0, 0, 0, 0, 0)
MAX_LABELS = 20_000


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a phrase of `width` words found at least twice in the text."""
    phrases = list(zip(*(words[i:] for i in range(width))))
    if len(set(phrases)) == len(phrases):
        return 0
    times = Counter(phrases)
    hit = np.fromiter((times[p] > 1 for p in phrases), bool, len(phrases))
    covered = np.zeros(len(words), bool)
    for i in range(width):
        covered[i : i + len(phrases)] |= hit
    return int(covered.sum())


def statistics(data: bytes) -> tuple[list[int], list[float]]:
    """COUNTS and FEATURES of one UTF-8 text."""
    words = data.split()  # on ASCII white space only
    solid = data.translate(None, SPACE)
    chars = len(solid.decode("utf-8", "replace"))
    lines = [line for line in data.split(b"\n") if line.strip()]
    symbols = len(solid) - len(solid.translate(None, SYMBOLS))
    dup_lines, repeats = len(lines) - len(set(lines)), repeated_words(words)
    n, size = max(len(words), 1), max(len(solid), 1)
    share = lambda those: (size - len(solid.translate(None, those))) / size
    counts = [len(words), chars, symbols, dup_lines, repeats]
    return counts, [
        np.log1p(len(words)), chars / n, symbols / n, dup_lines / max(len(lines), 1), repeats / n,
        share(UPPER), share(DIGITS), len(set(words)) / n, share(b"!?.,;:"), np.log1p(n / max(len(lines), 1)),
    ]


@dataclass(frozen=True)
class Trees:
    """Boosted trees as arrays: node i of a tree has children 2i+1 and 2i+2."""

    feature: np.ndarray  # tree x inner node
    cut: np.ndarray
    value: np.ndarray  # tree x leaf
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of FEATURES."""
        total = np.full(len(rows), self.start)
        inner, at = self.feature.shape[1], np.arange(len(rows))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(rows), int)
            while inner and node.size and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > cut[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, good: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, trends: tuple[int, ...] = TRENDS) -> Trees:
    """Boost trees for the log-odds of `good`, with the given trends; without both classes, a constant."""
    inner, leaves = 2**depth - 1, 2**depth
    mean = float(np.clip(good.mean() if len(good) else 1, 1e-3, 1 - 1e-3))
    start = float(np.log(mean / (1 - mean)))
    if len(np.unique(good)) < 2:
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)), start)
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(rows.shape[1])]
    binned = np.stack([np.searchsorted(c, rows[:, f], "left") for f, c in enumerate(cuts)], 1)
    total, out = np.full(len(rows), start), ([], [], [])
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = good - chance, chance * (1 - chance)
        feature, cut, value = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(leaves)
        members, bounds = {0: np.arange(len(rows))}, {0: (-np.inf, np.inf)}
        for node in range(inner):
            own, (low, high) = members[node], bounds[node]
            best, split = 1e-6, None
            best_value = lambda g, h: np.clip(g / (h + 1.0), low, high)
            gain = lambda g, h, v: g * v - 0.5 * (h + 1.0) * v * v
            g_all, h_all = slope[own].sum(), curve[own].sum()
            base = gain(g_all, h_all, best_value(g_all, h_all))
            for f, edges in enumerate(cuts):
                if not len(edges) or len(own) < 20:
                    continue
                g = np.bincount(binned[own, f], slope[own], len(edges) + 1).cumsum()[:-1]
                h = np.bincount(binned[own, f], curve[own], len(edges) + 1).cumsum()[:-1]
                left, right = best_value(g, h), best_value(g_all - g, h_all - h)
                won = gain(g, h, left) + gain(g_all - g, h_all - h, right) - base
                won[(h < 0.5) | (h_all - h < 0.5) | (trends[f] * (right - left) < 0)] = 0
                if won.max() > best:
                    k = int(won.argmax())
                    best, split = won[k], (f, k, (left[k] + right[k]) / 2)
            children = [(own, (low, high)), (own[:0], (low, high))]
            if split:
                f, k, middle = split
                feature[node], cut[node] = f, cuts[f][k]
                goes_right = binned[own, f] > k
                sides = [(low, high), (low, high)]
                if trends[f]:
                    sides = [(middle, high), (low, middle)] if trends[f] < 0 else [(low, middle), (middle, high)]
                children = [(own[~goes_right], sides[0]), (own[goes_right], sides[1])]
            for child, (rest, limits) in zip((2 * node + 1, 2 * node + 2), children):
                members[child], bounds[child] = rest, limits
        for leaf in range(leaves):
            own, (low, high) = members[inner + leaf], bounds[inner + leaf]
            value[leaf] = rate * np.clip(slope[own].sum() / (curve[own].sum() + 1.0), low, high)
            total[own] += value[leaf]
        for kept, part in zip(out, (feature, cut, value)):
            kept.append(part)
    return Trees(*map(np.array, out), start)


def train(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> Trees:
    """Fit trees to labelled documents: labels has doc_id and quality (1 good, 0 bad).

    At most max_labels of them are used, chosen by a hash of the id. Their statistics, a few numbers
    each, are all that reaches the driver.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    )

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(text.as_py() or b"")[1] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["quality", "stats"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    found = texts.selectExpr("cast(quality as double) quality", "text").mapInArrow(measure, "quality double, stats array<double>").toPandas()
    rows = np.array(found["stats"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort((*rows.T, found["quality"].to_numpy(float)))  # the same trees whatever order rows arrive in
    return fit(rows[order], found["quality"].to_numpy(float)[order])


def _verdicts(texts: pa.Array, trees: Trees, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts, failed, score and kept for each text."""
    found = [statistics(text.as_py() or b"") for text in texts]
    counts = np.array([c for c, _ in found], np.int64).reshape(-1, len(COUNTS))
    failed = (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])
    score = trees.score(np.array([f for _, f in found], float).reshape(-1, len(FEATURES)))
    return counts, failed, score, ~failed & (score >= threshold)


def assess(docs: DataFrame, trees: Trees, threshold: float = 0.5) -> DataFrame:
    """Statistics and verdict for every document.

    docs needs doc_id and text; other columns are ignored. Returns doc_id, COUNTS, base_failed (under
    50 words, or over half of them in repeated phrases), score and kept. A null or empty text has no
    words and fails. Repeated rows give repeated results.
    """

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, failed, score, kept = _verdicts(batch.column(1), trees, threshold)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts.T.copy()), pa.array(failed), pa.array(score), pa.array(kept)], ["doc_id", *COUNTS, "base_failed", "score", "kept"])

    columns = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, score double, kept boolean"
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text").mapInArrow(judge, columns)


def keep_good(docs: DataFrame, trees: Trees, threshold: float = 0.5) -> DataFrame:
    """The documents that `assess` keeps, with all their columns."""
    at = docs.columns.index("text")

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_verdicts(batch.column(at).cast(pa.binary()), trees, threshold)[3]))

    return docs.mapInArrow(judge, docs.schema)
