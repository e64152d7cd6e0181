"""Token counts of every prefix of a text, for questions about length limits.

A text is encoded once by dynamic programming over its prefixes. The encoding of a prefix is the
encoding of a shorter prefix and one last token, and the right last token is the only one that stays
apart from the token before it when the two are encoded together. So each prefix needs just the last
token of the shorter ones. What is stored is the change of the count from one prefix to the next, one
signed byte per character. The counts then answer how many tokens any prefix has, and how much of a
text fits into a budget, without encoding anything again.

Tokens never reach across a line break or from a word into the next space, so texts are worked off in
such pieces. Frequent pieces are remembered.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
PIECES = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+")
CACHED_PIECES = 400_000
OUTPUT_BYTES = 4 << 20


class PrefixCounter(dict):
    """Maps a piece of text to the changes of its token count, a signed byte per character."""

    def __init__(self, path: str):
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        ranks = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        self.gaps = {t for t in ranks if not t.strip(SPACE)}
        self.ranks = {t: rank for t, rank in ranks.items() if t not in self.gaps or t == SPACE}
        if len({ranks[t] for t in self.gaps}) > 1 or any(SPACE in t[1:] for t in self.ranks):
            raise ValueError("tokens of several spaces must rank equally, and no other token may have a space after its first character")
        self.after: defaultdict[str, dict[str, bool]] = defaultdict(dict)

    def merged(self, text: str) -> list[str]:
        """Tokens of a short text: the pair of the lowest rank is merged, the leftmost first, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == np.inf:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stays_after(self, left: str, right: str) -> bool:
        """Are two tokens, the first perhaps empty, still the same when their text is encoded as one?"""
        known = self.after[left][right] = self.merged(left + right) == [t for t in (left, right) if t]
        return known

    def gap_counts(self, length: int) -> list[int]:
        """The token count of 0, 1, ... `length` spaces, which merge from left to right."""
        parts, counts = [], [0]
        for _ in range(length):
            parts.append(SPACE)
            while len(parts) > 1 and parts[-2] + parts[-1] in self.gaps:
                parts[-2:] = [parts[-2] + parts[-1]]
            counts.append(len(parts))
        return counts

    def prefix_counts(self, piece: str) -> list[int]:
        """The token count of each prefix of a piece, the empty one first.

        Spaces before the last one merge after all letters have, and take that one in if it is still alone then.
        """
        extra = max(len(piece) - len(piece.lstrip(SPACE)) - 1, 0)
        gaps = self.gap_counts(extra + 1) if extra else [0, 1]
        word = piece[extra:]
        ranks, after = self.ranks, self.after
        # By prefix: its last token, what may follow that, its count, and whether its first token is a lone space.
        lasts, follows, counts, alone = [""], [after[""]], [0], [False]
        start = 0
        for end, char in enumerate(word, 1):
            if char in ranks:
                # Most often the token before has grown; otherwise the shortest candidates are the likeliest.
                token, near = word[start:end], end
                while token not in ranks or not (follows[start][token] if token in follows[start] else self.stays_after(lasts[start], token)):
                    start = near = near - 1
                    token = word[start:end]
                counts.append(counts[start] + 1)
                alone.append(alone[start] if start else token == SPACE)
            else:  # written as its bytes, which merge with nothing
                token, start = "", end
                counts.append(counts[-1] + len(char.encode()))
                alone.append(alone[-1])
            lasts.append(token)
            follows.append(after[token])
        if not extra:
            return counts
        return gaps[: extra + 1] + [count + (gaps[-1] - 1 if lone else gaps[-2]) for count, lone in zip(counts[1:], alone[1:])]

    def __missing__(self, piece: str) -> bytes:
        counts = self.prefix_counts(piece)
        changes = bytes([(after - before) & 255 for before, after in zip(counts, counts[1:])])
        if len(piece) <= 40:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = changes
        return changes

    def changes(self, text: str) -> Iterator[bytes]:
        """Changes of a text's count from each prefix to the next, piece by piece.

        Every text is read with a space in front; that space and the first character make one step.
        """
        if text:
            spaced = SPACE + text.replace(" ", SPACE)
            pieces = map(self.__getitem__, map(re.Match.group, PIECES.finditer(spaced)))
            first = next(pieces)
            if len(first) == 1:
                first += next(pieces)
            yield bytes([(first[0] + first[1]) & 255]) + first[2:]
            yield from pieces


@lru_cache(maxsize=2)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Token counts of every document and of all prefixes of its text.

    docs needs doc_id and text; other columns are ignored. `path` is a sentencepiece model that merges
    byte pairs, readable on every machine. Returns doc_id, n_bytes (of the text in UTF-8), n_tokens and
    changes: a signed byte per character, of which the first n add up to the token count of the first
    n characters. A null or empty text has no bytes, tokens and changes. Repeated rows give repeated results.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("changes", pa.binary())])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in batches:
            rows, held, sent = [], 0, 0
            for text in batch.column(2):
                changes = b"".join(counter.changes(text.as_py() or ""))
                rows.append((int(np.frombuffer(changes, np.int8).sum(dtype=np.int64)), changes))
                held += len(changes)
                if held > OUTPUT_BYTES or sent + len(rows) == len(batch):
                    known = batch.slice(sent, len(rows))
                    yield pa.RecordBatch.from_arrays([known.column(0), known.column(1), *(pa.array(c, t) for c, t in zip(zip(*rows), schema.types[2:]))], schema=schema)
                    sent, rows, held = sent + len(rows), [], 0

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, changes binary")


def _running(changes: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(changes, np.int8), dtype=np.int64)


def characters_within(changes: Column | str, budget: int) -> Column:
    """The most characters from the start of a text that have at most `budget` tokens; null for null changes."""

    @F.arrow_udf("long")
    def longest(stored: pa.Array) -> pa.Array:
        fitting = lambda x: int(np.append(0, np.flatnonzero(_running(x) <= budget) + 1)[-1])
        return pa.array([None if x is None else fitting(x) for x in stored.to_pylist()], pa.int64())

    return longest(changes)


def tokens_before(changes: Column | str, position: Column | str) -> Column:
    """The token count of a text's first `position` characters; null if either is null."""

    @F.arrow_udf("long")
    def counted(stored: pa.Array, positions: pa.Array) -> pa.Array:
        pairs = zip(stored.to_pylist(), positions.to_pylist())
        return pa.array([None if x is None or n is None else int(np.frombuffer(x[: max(n, 0)], np.int8).sum(dtype=np.int64)) for x, n in pairs], pa.int64())

    return counted(changes, position)
