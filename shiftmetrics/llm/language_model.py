"""Log-likelihood of whole documents under a gated recurrent language model.

The network predicts a word's slot: one of the most frequent words, the end of the text, or a group
of rarer words with similar spelling. Its softmax is factored into classes of slots. A rare word's
share of its group comes from counts over the whole corpus. Documents are scored side by side in
windows, and the hidden state is carried from window to window, so a text counts from its first word
to its end.

The network learns from every word of all training documents. It starts from the frequencies of the
slots. In each of a few rounds, with a growing share of the documents, every task goes through its own ones
by truncated backpropagation, and the tasks' weights are averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.llm.words import word_hashes
from shiftmetrics.plans.storage import checkpoint_root

CLASSES = WIDTH = 32  # classes of slots, slots in a class
SLOTS, GROUPS, HIDDEN = CLASSES * WIDTH, 64, 32
FREQUENT = 1 << 16
WINDOW = 32
#: Eighths of the training documents that each round learns from; together they are all.
ROUNDS = ((0, 0), (1, 1), (2, 3), (4, 7))
STREAM = 1 << 19  # tokens that a task learns from at a time
BUCKETS = 16  # in which weights are averaged before they reach the driver
END = np.int64(-64)  # stands for the end of a text; group 0, and no word's hash


def words_of(data: bytes) -> np.ndarray:
    """A text's words as hashes, the last six bits being the group of spelling, then END."""
    hashes, starts, ends = word_hashes(data)
    codes = np.frombuffer(data.lower(), np.uint8)
    group = (codes[ends - 1].astype(np.uint64) + np.uint64(7) * codes[starts]) % np.uint64(GROUPS) if len(starts) else hashes
    return np.append(((hashes >> np.uint64(7) << np.uint64(6)) | group).view(np.int64), END)


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


WEIGHTS = ("taken", "turn", "classes", "slots")


@dataclass
class Network:
    """A gated recurrent unit over slots, with a class-factored softmax on top."""

    taken: np.ndarray  # slot x 3 hidden: what reading a slot adds to the gates
    turn: np.ndarray  # hidden x 3 hidden
    classes: np.ndarray  # hidden + 1 x class, the last row being the bias
    slots: np.ndarray  # class x hidden + 1 x slot in it

    @classmethod
    def random(cls, seed: int = 5, mass: np.ndarray | None = None) -> Network:
        """An untrained network; with mass, how frequent each slot is, it predicts slots by that alone."""
        draw = lambda *shape: (np.random.default_rng(seed).standard_normal(shape) * 0.1).astype("f4")
        net = cls(draw(SLOTS, 3 * HIDDEN), draw(HIDDEN, 3 * HIDDEN), draw(HIDDEN + 1, CLASSES), draw(CLASSES, HIDDEN + 1, WIDTH))
        if mass is not None:
            table = mass.reshape(CLASSES, WIDTH)
            net.classes[:-1], net.classes[-1] = net.classes[:-1] * 0.1, np.log(table.sum(axis=1))
            net.slots[:, :-1], net.slots[:, -1] = net.slots[:, :-1] * 0.1, np.log(table)
        return net

    def packed(self) -> bytes:
        """All weights as little-endian 32-bit numbers."""
        return b"".join(getattr(self, n).astype("<f4").tobytes() for n in WEIGHTS)

    @classmethod
    def unpacked(cls, data: bytes) -> Network:
        """The opposite of `packed`."""
        net, flat, at = cls.random(), np.frombuffer(data, "<f4"), 0
        for n in WEIGHTS:
            old = getattr(net, n)
            setattr(net, n, flat[at : at + old.size].reshape(old.shape).astype("f4"))
            at += old.size
        return net

    def step(self, state: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what backpropagation needs."""
        read, old = self.taken[slots], state @ self.turn
        gates = sigmoid(read[:, : 2 * HIDDEN] + old[:, : 2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(read[:, 2 * HIDDEN :] + reset * old[:, 2 * HIDDEN :])
        return new + keep * (state - new), keep, reset, new, old[:, 2 * HIDDEN :]

    def output(self, states: np.ndarray, slots: np.ndarray, grads: Network | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log-probabilities of slots, each given the state before it; with grads, also their slope by state."""
        ones = np.append(states, np.ones((len(states), 1), "f4"), axis=1)
        group, place, at = slots // WIDTH, slots % WIDTH, np.arange(len(slots))
        scores = log_softmax(ones @ self.classes)
        chance, back = scores[at, group], None
        if grads is not None:
            error = -np.exp(scores)
            error[at, group] += 1
            grads.classes += ones.T @ error
            back = error @ self.classes.T
        order = np.argsort(group, kind="stable")
        bounds = np.searchsorted(group[order], np.arange(CLASSES + 1))
        for c in range(CLASSES):
            own = order[bounds[c] : bounds[c + 1]]
            if len(own):
                scores = log_softmax(ones[own] @ self.slots[c])
                chance[own] += scores[np.arange(len(own)), place[own]]
                if grads is not None:
                    error = -np.exp(scores)
                    error[np.arange(len(own)), place[own]] += 1
                    grads.slots[c] += ones[own].T @ error
                    back[own] += error @ self.slots[c].T
        return chance, None if back is None else back[:, :-1]


class Learner:
    """Trains a network on one stream of slots after another."""

    def __init__(self, net: Network, rate: float):
        self.net, self.rate, self.done = net, rate, 0
        self.first, self.second = ({n: np.zeros_like(getattr(net, n)) for n in WEIGHTS} for _ in range(2))

    def learn(self, stream: np.ndarray) -> None:
        """One pass by backpropagation through windows of WINDOW words, over stretches of the stream side by side."""
        net, rows = self.net, min(max(len(stream) // (40 * WINDOW), 1), 256)
        length = -(-len(stream) // rows)
        lanes = np.append(stream, stream[: length * rows - len(stream)]).reshape(rows, length).T
        state = np.zeros((rows, HIDDEN), "f4")
        for start in range(0, len(lanes), WINDOW):
            part, states, kept = lanes[start : start + WINDOW], [state], []
            for slots in part:
                state, *rest = net.step(state, slots)
                states.append(state)
                kept.append(rest)
            grads = Network(*(np.zeros_like(getattr(net, n)) for n in WEIGHTS))
            back = net.output(np.concatenate(states[:-1]), part.ravel(), grads)[1].reshape(len(part), rows, HIDDEN)
            slope, pulls, turns = np.zeros_like(state), [], []
            for t in range(len(part) - 1, -1, -1):
                keep, reset, new, old = kept[t]
                pull_new = slope * (1 - keep) * (1 - new * new)
                pull = np.concatenate([slope * (states[t] - new) * keep * (1 - keep), pull_new * old * reset * (1 - reset), pull_new], axis=1)
                turned = np.concatenate([pull[:, : 2 * HIDDEN], pull_new * reset], axis=1)
                pulls.append(pull)
                turns.append(turned)
                slope = slope * keep + turned @ net.turn.T + back[t]
            grads.turn += np.concatenate(states[-2::-1]).T @ np.concatenate(turns)
            read = part[::-1].ravel()
            order = np.argsort(read.astype("i2"), kind="stable")
            firsts = np.flatnonzero(np.diff(read[order], prepend=-1))
            grads.taken[read[order[firsts]]] = np.add.reduceat(np.concatenate(pulls)[order], firsts, axis=0)
            self.done += 1
            for n in WEIGHTS:
                slopes = getattr(grads, n) / part.size * 32
                self.first[n] += 0.1 * (slopes - self.first[n])
                self.second[n] += 0.01 * (slopes**2 - self.second[n])
                pace = self.rate * np.sqrt(1 - 0.99**self.done) / (1 - 0.9**self.done)
                setattr(net, n, getattr(net, n) + (pace * self.first[n] / (np.sqrt(self.second[n]) + 1e-6)).astype("f4"))


@dataclass
class Model:
    """The network with the corpus counts that it needs."""

    words: np.ndarray  # frequent words, sorted
    counts: np.ndarray
    slot: np.ndarray  # of each frequent word; -1 if its group stands for it
    groups: np.ndarray  # log10 of the mass of rare words by group
    total: float  # log10 of the smoothed number of all tokens
    network: Network | None = None

    def mass(self) -> np.ndarray:
        """How frequent each slot is."""
        known = self.slot >= 0
        frequent = np.full(SLOTS - GROUPS, 0.1)
        frequent[self.slot[known]] += self.counts[known]
        return np.append(frequent, 10**self.groups)

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index among the frequent words (-1 if not there), and slot."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        at[self.words[at] != words] = -1
        slot = np.where(at >= 0, self.slot[at], -1)
        return at, np.where(slot >= 0, slot, SLOTS - GROUPS + (words & (GROUPS - 1)))

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10-probability of each text's slots; the state carries over from window to window."""
        sizes = np.array([len(t) for t in texts])
        order = np.argsort(-sizes, kind="stable")
        starts, flat = (np.cumsum(sizes) - sizes)[order], np.concatenate(texts)
        active = np.searchsorted(-sizes[order], -np.arange(1, sizes.max() + 1), side="right")
        state, out = np.zeros((len(texts), HIDDEN), "f4"), np.zeros(len(texts))
        for low in range(0, len(active), WINDOW):
            states, slots, rows = [], [], []
            for t in range(low, min(low + WINDOW, len(active))):
                n = active[t]
                read = flat[starts[:n] + t]
                states.append(state[:n])
                slots.append(read)
                rows.append(np.arange(n))
                state = self.network.step(state[:n], read)[0]
            chance = self.network.output(np.concatenate(states), np.concatenate(slots))[0]
            out += np.bincount(np.concatenate(rows), chance, len(texts))
        result = np.empty(len(texts))
        result[order] = out / np.log(10)
        return result


def count_words(texts: DataFrame) -> DataFrame:
    """(word, times) over all texts, pre-counted batch by batch."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, times = np.unique(np.concatenate([words_of(t.as_py() or b"") for t in batch.column(0)] or [np.zeros(0, np.int64)]), return_counts=True)
            for i in range(0, len(words), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(words[i : i + 100_000]), pa.array(times[i : i + 100_000])], ["word", "times"])

    return texts.select("text").mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))


def prepare(counts: DataFrame) -> tuple[Model, int, int]:
    """A model without its network, the number of training tokens, and of different ones."""
    tokens, kinds = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    # the least count that leaves no more than FREQUENT words, from a histogram of a few thousand bins
    size, room, least = F.floor(F.log("times") * 64), FREQUENT, None
    for row in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["size"]
    top = counts.where(size >= F.lit(least)).toPandas()
    words, times = top["word"].to_numpy(np.int64), top["times"].to_numpy(np.int64)
    if END not in words:
        words, times = np.append(words, END), np.append(times, 0)
    rank = np.lexsort((words, -times, words != END))[: SLOTS - GROUPS]  # the end always has a slot
    slot = np.full(len(words), -1)
    slot[rank] = np.arange(len(rank))
    mass = np.full(GROUPS, 0.1)  # for words never seen
    for group, total in counts.groupBy(F.col("word").bitwiseAND(GROUPS - 1)).agg(F.sum(F.col("times") + F.lit(0.1))).collect():
        mass[group] += float(total)
    np.subtract.at(mass, words[rank] & (GROUPS - 1), np.where(times[rank] > 0, times[rank] + 0.1, 0))
    order = np.argsort(words)
    total = np.log10(tokens + 0.1 * (kinds + 1))
    return Model(words[order], times[order], slot[order], np.log10(np.maximum(mass, 0.1)), total), tokens, kinds


def averaged(rows: Iterable[tuple[int, bytes]]) -> tuple[int, bytes]:
    """The number of tokens learned from, and the mean weights by that number."""
    tokens, total = 0, 0.0
    for own, packed in rows:
        tokens, total = tokens + own, total + own * np.frombuffer(packed, "<f4").astype(float)
    return tokens, (total / max(tokens, 1)).astype("<f4").tobytes() if tokens else b""


def train(texts: DataFrame, model: Model, rate: float = 0.01) -> Network:
    """A network that has learned from every word of texts (doc_id, text), each document in one round."""

    def learner_of(net: bytes, pace: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            learner, held, size, tokens = Learner(Network.unpacked(net), pace), [], 0, 0
            for text in (t for batch in batches for t in batch.column(0)):
                slots = model.places(words_of(text.as_py() or b""))[1].astype("i2")
                for part in np.array_split(slots, len(slots) // STREAM + 1):
                    held.append(part)
                    size, tokens = size + len(part), tokens + len(part)
                    if size >= STREAM:
                        learner.learn(np.concatenate(held).astype(int))
                        held, size = [], 0
            if size:
                learner.learn(np.concatenate(held).astype(int))
            if tokens:
                yield pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([learner.net.packed()])], ["tokens", "weights"])

        return learn

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, weights = averaged((n.as_py(), w.as_py()) for batch in batches for n, w in zip(*batch.columns))
        if tokens:
            yield pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([weights])], ["tokens", "weights"])

    schema, net = "tokens long, weights binary", Network.random(mass=model.mass()).packed()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(8))
    for number, (low, high) in enumerate(ROUNDS):
        part = texts.where(share.between(low, high)).select("text")
        trained = part.mapInArrow(learner_of(net, rate / (number + 1)), schema)
        found = trained.repartition(BUCKETS).mapInArrow(merge, schema).collect()
        net = averaged(map(tuple, found))[1] or net
    return Network.unpacked(net)


def score_documents(docs: DataFrame) -> DataFrame:
    """How likely each document is under a model of the others.

    docs needs doc_id and text; other columns are ignored. The model learns from documents whose id's
    CRC-32 is not divisible by ten. Returns doc_id, held_out, n_tokens (words and the end), n_known
    (seen in training), train_tokens, base_score (log10-probability under word counts alone) and
    score (under the network). A null or empty text is just its end. Repeated rows give repeated
    results. Needs a checkpoint folder that all machines share.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), F.col("text").cast("binary").alias("text"))
    checkpoint_root(docs.sparkSession)
    counts = count_words(texts.where("not held_out")).checkpoint()
    model, tokens, _ = prepare(counts)
    model.network = train(texts.where("not held_out"), model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "word", "times"]
        for batch in (part for whole in batches for part in (whole.slice(i, 2500) for i in range(0, whole.num_rows, 2500))):
            texts, known, base, extra, rare = [], [], [], [], []
            for text in batch.column(3):
                words = words_of(text.as_py() or b"")
                at, slot = model.places(words)
                texts.append(slot)
                seen, grouped = at >= 0, slot >= SLOTS - GROUPS
                logs = np.log10(model.counts[at[seen]] + 0.1)
                known.append(int((model.counts[at[seen]] > 0).sum()))
                base.append(logs.sum() - len(words) * model.total)
                extra.append(logs[grouped[seen]].sum() - model.groups[slot[grouped] - (SLOTS - GROUPS)].sum())
                rare.append(np.unique(words[~seen], return_counts=True))
            rows, docs_, held = (batch.column(i) for i in range(3))
            sizes = np.array([len(t) for t in texts])
            # a document's own row gets a word of its own, so that the join spreads such rows
            alone = pa.array(rows.to_numpy() * -128 - 127)
            yield pa.RecordBatch.from_arrays([rows, docs_, held, pa.array(sizes), pa.array(known), pa.array(base), pa.array(model.score(texts) + extra), alone, pa.array(np.zeros(len(sizes), int))], names)
            size = np.array([len(w) for w, _ in rare])
            owner = pa.array(np.repeat(np.arange(len(rare)), size))
            none = lambda kind: pa.nulls(int(size.sum()), kind)
            yield pa.RecordBatch.from_arrays([rows.take(owner), none(pa.int64()), none(pa.bool_()), none(pa.int64()), none(pa.int64()), none(pa.float64()), none(pa.float64()), pa.array(np.concatenate([w for w, _ in rare])), pa.array(np.concatenate([n for _, n in rare]))], names)

    parts = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text").mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, word long, times long"
    )
    seen = counts.select(F.col("word").alias("seen_word"), F.col("times").alias("seen"))
    log = F.col("times") * F.log10(F.coalesce("seen", F.lit(0)) + F.lit(0.1))
    return (
        parts.join(seen, F.col("word") == F.col("seen_word"), "left").groupBy("row").agg(
            F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"),
            (F.sum("n_known") + F.sum(F.when(F.col("seen") > 0, F.col("times")).otherwise(0))).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            (F.sum("base_score") + F.sum(log)).alias("base_score"), (F.sum("score") + F.sum(log)).alias("score"),
        ).drop("row")
    )
