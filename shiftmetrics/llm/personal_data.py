"""Personal data in whole documents: e-mail and IP addresses, payment cards and phone numbers.

Fixed patterns find the usual written forms. A linear-chain conditional random field over word
shapes adds the forms that they miss, such as phone numbers without a country code or masked e-mail
addresses. It learns from a small labelled table, and Viterbi decodes all lines of a batch at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)
MAX_SHAPES = 50_000
MAX_WORDS = 200_000
GROUP_CHARS = 1 << 20

LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Sentences with labelled values, all made up for training; {} marks where a value goes.
SENTENCES = (
    "please write to {} before noon", "call {} for details.", "Contact: {}, or ask at the desk",
    "her number is {} and she answers late", "escribe a {} por favor", "Bitte an {} senden",
    "le contact est {} pour la suite", "{} was listed on the page", "sent from {}", "the value {} appears here",
)
VALUES = {
    "email": ("anna.berg@mail.example.org", "jo77@example.com", "max_k@post.example.net,", "lee(at)example.org", "kim[at]mail.example.com"),
    "ip": ("10.20.30.40", "192.168.4.17", "203.0.113.9,", "8.8.4.4"),
    "card": ("4111111111111111", "5500005555555559", "4012 8888 8888 1881", "4111-1111-1111-1111."),
    "phone": ("+1 (212) 555-0187", "+44 20 7946 0958", "(415) 555-0132", "212-555-0170", "555.010.7788", "+358401234567,"),
    "other": (
        "1234567890123456", "9999888877776665,", "2024-05-17", "17.5.2024", "3.14", "1.2.3", "300.400.500.600", "12,500", "1999", "42",
        "#17", "v2.0.1", "10:30", "5-6", "A4", "$$$", "token=b44e15e09fd3", "b44e15e09fd311c3cf31", "and/or", "the | table", "(see", "e.g.", "WORD!!", "1/2", "2362971821055609", "1 2 3 4 5", "100%", "user@home",
        "16 (3)", "12 - 14", "2020-2021", "ISBN", "'quoted'", "x = 5;", "0.75", "99 999",
    ),
}


def labelled_examples() -> list[tuple[str, str, str]]:
    """The labelled table that the field learns from by default: (sentence with {}, value, label)."""
    return [(s, value, label) for label, values in VALUES.items() for value in values for s in SENTENCES]


def luhn(digits: str) -> bool:
    """Does a digit string pass the card checksum?"""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d // 10 + d % 10 for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of the fixed patterns' matches, leftmost and apart within a kind."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            found.append((start, match.end(), 0))
        done = match.end() if match else at + 1
        at = text.find("@", done)
    if re.search("[0-9]", text):
        found += [(*m.span(), 1) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
        for match in CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*match.span(), 2))
        found += [(*m.span(), 3) for m in PHONE.finditer(text) if 10 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def shape(word: str) -> str:
    """A word's outline: letters as a, digits as 0 with their count, other characters as they are."""
    word = word.strip(".,;:!?\"'")
    if len(word) > 64:
        return "long"
    if word.isalpha():
        return "a"
    digits = re.sub(r"\D", "", word)
    if word.isdecimal() and word.isascii() and len(word) > 12:
        return "card" if luhn(word) else "number"
    if re.fullmatch(r"[0-9]+(\.[0-9]+){3}", word):
        return "address" if all(int(p[:4]) <= 255 for p in word.split(".")) else "dotted"
    outline = re.sub(r"[^\W\d_]+", "a", word)
    return re.sub(r"\d+", lambda m: f"0{min(len(m[0]), 9)}", outline)[:24] if digits else re.sub(r"(\W)\1+", r"\1", outline)[:24]


def shape_features(outline: str) -> list[str]:
    """What the field knows about an outline; the parts let it judge outlines it never saw."""
    if outline in ("a", "long", ""):
        return [outline]
    digits = len(re.findall(r"\d\d", outline))
    return [outline, f"groups{min(digits, 4)}", *(f"has{c}" for c in "@()+-." if c in outline)]


@dataclass(frozen=True)
class Field:
    """Weights of the random field: a row of label scores for each feature, by its role."""

    features: dict[str, int]
    states: np.ndarray  # role (word, one before, one after) x feature x label
    moves: np.ndarray  # label x next label

    def rows(self, outline: str) -> np.ndarray:
        """Scores that a word with this outline gives to itself and to its neighbours."""
        known = [self.features[f] for f in shape_features(outline) if f in self.features]
        return self.states[:, known].sum(axis=1)


def _sequence(sentence: str, value: str, label: str) -> tuple[list[str], list[int]]:
    before, after = sentence.split("{}")
    head, body, tail = before.split(), value.split(), after.strip(" ").split()
    if after[:1].strip() and tail:  # punctuation that touches the value
        body[-1] += tail.pop(0)
    return head + body + tail, [0] * len(head) + [LABELS.index(label)] * len(body) + [0] * len(tail)


def train(examples: Iterable[tuple[str, str, str]] | None = None, epochs: int = 40, rate: float = 0.3) -> Field:
    """Fit the field to labelled examples by gradient ascent on their log-likelihood."""
    data = [_sequence(*row) for row in (examples or labelled_examples())]
    names = sorted({f for words, _ in data for w in words for f in shape_features(shape(w))} | {"<edge>"})
    features, labels = {f: i for i, f in enumerate(names)}, len(LABELS)
    length = max(len(words) for words, _ in data)
    used = np.zeros((len(data), length + 2, len(names)))
    used[:, :, features["<edge>"]] = 1
    gold, real = np.zeros((len(data), length), int), np.zeros((len(data), length), bool)
    for i, (words, tags) in enumerate(data):
        for t, word in enumerate(words):
            used[i, t + 1] = 0
            used[i, t + 1, [features[f] for f in shape_features(shape(word))]] = 1
        gold[i, : len(tags)], real[i, : len(tags)] = tags, True
    here, before, after = used[:, 1:-1], used[:, :-2], used[:, 2:]
    truth = np.eye(labels)[gold] * real[..., None]
    pairs = (real[:, 1:] & real[:, :-1])[..., None, None]
    states, moves = np.zeros((3, len(names), labels)), np.zeros((labels, labels))
    seen = [np.full_like(states, 1e-6), np.full_like(moves, 1e-6)]
    flat = lambda x: x.reshape(-1, x.shape[-1])
    for _ in range(epochs):
        scores = here @ states[0] + before @ states[1] + after @ states[2]
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, length):
            step = np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, axis=1) + scores[:, t]
            forward[:, t] = np.where(real[:, t, None], step, forward[:, t - 1])
        for t in range(length - 2, -1, -1):
            step = np.logaddexp.reduce(moves + (scores[:, t + 1] + backward[:, t + 1])[:, None], axis=2)
            backward[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
        odds = np.exp(forward + backward - total) * real[..., None]
        both = forward[:, :-1, :, None] + moves + (scores[:, 1:] + backward[:, 1:])[:, :, None] - total[..., None]
        gap = flat(truth - odds)
        up = np.stack([flat(x).T @ gap for x in (here, before, after)]) - 0.05 * states
        turn = ((truth[:, :-1, :, None] * truth[:, 1:, None] - np.exp(np.minimum(both, 0))) * pairs).sum((0, 1)) - 0.05 * moves
        for weights, slope, sums in ((states, up, seen[0]), (moves, turn, seen[1])):
            sums += slope**2
            weights += rate * slope / np.sqrt(sums)
    return Field(features, states, moves)


class Tagger:
    """Labels all words of many texts at once."""

    def __init__(self, field: Field):
        self.field = field
        self._forget()

    def _forget(self) -> None:
        edge = self.field.states[:, self.field.features["<edge>"]]
        self.words: dict[str, int] = {}
        self.outlines: dict[str, int] = {}
        self.table = np.concatenate([edge[None], np.zeros((MAX_SHAPES, *edge.shape))]).astype("f4")

    def _row(self, word: str) -> int:
        outline = shape(word)
        row = self.outlines.get(outline)
        if row is None:
            row = self.outlines[outline] = len(self.outlines) + 1
            if row == len(self.table):  # one group of texts with more outlines than usual
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[row] = self.field.rows(outline)
        if len(word) <= 40:
            self.words[word] = row
        return row

    def _open(self, scores: np.ndarray) -> np.ndarray:
        """Words that need decoding.

        Where "other" beats each label by more than any moves to and from the neighbours can give
        back, every best path has "other". Such words, which most of a text is made of, split a line
        into stretches that can be decoded apart.
        """
        moves, is_open = self.field.moves, np.zeros(len(scores), bool)
        for label in range(1, len(LABELS)):
            enter, leave = (moves[:, 0] - moves[:, label]).min(), (moves[0] - moves[label]).min()
            is_open |= scores[:, 0] - scores[:, label] + min(enter, 0) + min(leave, 0) < 1e-3
        return is_open

    def tag(self, lines: list[list[str]]) -> list[np.ndarray]:
        """The most likely labels of each line of words."""
        if len(self.words) > MAX_WORDS or len(self.outlines) > MAX_SHAPES // 2:
            self._forget()
        known, sizes = self.words, np.array([len(line) for line in lines], int)
        plain, flat = self._row("a"), [0]
        for line in lines:  # a zero stands between lines
            flat += [plain if w.isalpha() else known.get(w) or self._row(w) for w in line]
            flat.append(0)
        rows = np.array(flat)
        scores = self.table[rows, 0]
        scores[1:] += self.table[rows[:-1], 1]
        scores[:-1] += self.table[rows[1:], 2]
        moves = self.field.moves.astype("f4")
        turns = np.diff((self._open(scores) & (rows > 0)).astype("i1"), prepend=0, append=0)
        starts, stops = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
        scores[starts] += np.where(rows[starts - 1, None] > 0, moves[0], 0)
        scores[stops - 1] += np.where(rows[stops, None] > 0, moves[:, 0], 0)
        labels = np.zeros(len(rows), "i1")
        self._decode(scores, moves, starts, stops - starts, labels)
        first = np.cumsum(sizes + 1) - sizes
        return [labels[a : a + n] for a, n in zip(first, sizes)]

    @staticmethod
    def _decode(scores: np.ndarray, moves: np.ndarray, starts: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> None:
        """Viterbi over all stretches side by side, the longest first."""
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        longest = int(sizes.max(initial=0))
        if not longest:
            return
        active = np.searchsorted(-sizes, -np.arange(1, longest + 1), side="right")
        back = np.zeros((len(scores), len(LABELS)), "i1")
        best = scores[starts]
        ends = best.copy()
        for t in range(1, longest):
            n = active[t]
            ways = best[:n, :, None] + moves
            back[starts[:n] + t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[starts[:n] + t]
            ends[:n] = best
        current = ends.argmax(axis=1)
        for t in range(longest - 1, -1, -1):
            n = active[t]
            labels[starts[:n] + t] = current[:n]
            current[:n] = back[starts[:n] + t, current[:n]]


def _placed(line: str, offset: int, labels: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Character spans of runs of labelled words in a line that starts at offset."""
    last = None
    for match, label in zip(re.finditer(r"\S+", line), labels.tolist()):
        word = match[0].rstrip(".,;:!?\"'") or match[0]
        span = (offset + match.start(), offset + match.start() + len(word), label - 1)
        if last and label and last[2] == label - 1:
            last = (last[0], span[1], last[2])
            continue
        if last:
            yield last
        last = span if label else None
    if last:
        yield last


def _outside(text: str, spans: list[tuple[int, int, int]], taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """What is left of each span outside the taken ones, if it has a letter or digit; both are sorted by start."""
    taken = sorted(taken)
    first = 0
    for start, end, kind in spans:
        while first < len(taken) and taken[first][1] <= start:
            first += 1
        i = first
        while start < end:
            stop = min(taken[i][0], end) if i < len(taken) else end
            part = text[start:stop]
            if any(map(str.isalnum, part)):
                left = start + len(part) - len(part.lstrip())
                yield left, left + len(part.strip()), kind
            if stop == end:
                break
            start, i = max(start, taken[i][1]), i + 1


def find_personal_data(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """Spans of personal data in every document.

    docs needs doc_id and text; other columns are ignored. Returns doc_id and spans, an array of
    (kind, start, end, by_pattern) by start, then kind in the order of KINDS; offsets count code
    points and the end is exclusive. Where spans of the field meet
    those of the patterns, only what is outside them stays. A null
    or empty text has none. Repeated rows give repeated results.
    """
    field = field or train()

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(field)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])

        def tagged(texts: list[str]) -> list[list]:
            parts = [text.split("\n") for text in texts]
            labels = iter(tagger.tag([line.split() for lines in parts for line in lines]))
            out = []
            for text, lines in zip(texts, parts):
                sure, more, offset = pattern_spans(text), [], 0
                for line in lines:
                    if (own := next(labels)).any():
                        more += _placed(line, offset, own)
                    offset += len(line) + 1
                more = list(_outside(text, more, sure))
                both = [(*s, True) for s in sure] + [(*s, False) for s in more]
                out.append([{"kind": KINDS[k], "start": a, "end": e, "by_pattern": p} for a, e, k, p in sorted(both, key=lambda s: (s[0], s[2]))])
            return out

        for batch in batches:
            found, group, held = [], [], 0
            for text in batch.column(1):
                group.append(text.as_py() or "")
                held += len(group[-1])
                if held > GROUP_CHARS:
                    found, group, held = found + tagged(group), [], 0
            found += tagged(group)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(kind))], ["doc_id", "spans"])

    columns = "doc_id long, spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(find, columns)
