"""Byte-pair encoding of whole documents, and decoding of the ids.

A text streams through a transducer. White space ends a word for good, so words are encoded one by
one. Inside a word without white space (a long address, an unspaced script) a token is emitted as
soon as no later character can change it: `lookahead` is worked out from the merge list, and the
transducer holds back no more than that many symbols. Working memory therefore stays the same for
a text of any length.

Why the lookahead is enough: characters beyond the end of what has been read can change a merge only
if the merge's right part reaches them. That changed merge can in turn change only a merge of a
later rank, whose right part begins with the first one's left part. The longest such chain of
falling left parts, summed in symbols, bounds how far back a change can travel.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BLOCK_CHARS = 1 << 16
CACHED_WORDS = 400_000
OUTPUT_BYTES = 4 << 20


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    symbol = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [symbol[b] for b in range(256)]


class Vocabulary:
    """Tokens, merges and text rules of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {(self.ids[left], self.ids[right]): rank for rank, (left, right) in enumerate(merges)}
        self.merged = [self.ids[left + right] for left, right in merges]
        self.sizes = {i: len(t.removesuffix(self.word_end)) if t != self.word_end else len(t) for t, i in self.ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pretoken = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.lookahead = self._lookahead(merges)

    def _lookahead(self, merges: list[tuple[str, str]]) -> int | None:
        """Symbols that may still change what was read; None if the merge order gives no bound."""
        length = lambda token: len(token.removesuffix(self.word_end)) if self.word_end else len(token)
        made = {}
        for rank, (left, right) in enumerate(merges):
            if made.get(left, -1) >= rank or made.get(right, -1) >= rank:
                return None
            made.setdefault(left + right, rank)
        first = {left + right for left, right in merges}
        if any(len(t) > 1 and t not in first and length(t) > 1 for pair in merges for t in pair):
            return None
        reach: dict[str, int] = {}  # by a token that a merge's right part begins with
        longest = 0
        for left, right in reversed(merges):
            reach[left] = max(reach.get(left, 0), reach.get(left + right, 0))
            chain = length(left) + reach[left]
            reach[right] = max(reach.get(right, 0), chain)
            longest = max(longest, chain)
        return longest + max(map(length, self.ids))


class Transducer:
    """Turns the symbols of one word, given as ids, into token ids, holding back only what may still change."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.held = vocabulary, []

    def feed(self, symbols: list[int], last: bool = False) -> list[int]:
        """The tokens that are certain once `symbols` have been read."""
        held = self.held + symbols if self.held else symbols
        ahead = self.vocabulary.lookahead
        if last:
            self.held = []
            return self._merged(held)
        self.held = held
        if ahead is None or len(held) < 2 * ahead:
            return []
        tokens, stable, end = self._merged(held), 0, 0
        while end + self.vocabulary.sizes[tokens[stable]] <= len(held) - ahead:
            end, stable = end + self.vocabulary.sizes[tokens[stable]], stable + 1
        self.held = held[end:]
        return tokens[:stable]

    def _merged(self, symbols: list[int]) -> list[int]:
        """Merge the pair of the lowest rank, the leftmost first, until none is left."""
        rank_of, merged, none = self.vocabulary.ranks.get, self.vocabulary.merged, len(self.vocabulary.ranks)
        parts = list(symbols)
        ranks = [rank_of(pair, none) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            parts[i : i + 2] = [merged[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((parts[i - 1], parts[i]), none)
            if i < len(ranks):
                ranks[i] = rank_of((parts[i], parts[i + 1]), none)
        return parts


class Encoder(dict):
    """Ids of white-space separated words, packed as little-endian 32-bit integers.

    Short words are remembered, up to CACHED_WORDS of them.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.inner = [vocabulary.ids[s] for s in byte_symbols()]
        self.final = [vocabulary.ids[s + vocabulary.word_end] for s in byte_symbols()]
        self.pretokens: dict[str, list[int]] = {}
        self.specials = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.space = re.compile(f"[{SPACE}]")
        self.spaces = re.compile(f"[{SPACE}]+")

    def __missing__(self, word: str) -> bytes:
        normal = "".join(c.lower() for c in unicodedata.normalize("NFC", word)) if not word.isascii() else word.lower()
        if normal.isalpha():
            ids = self._pretoken(normal)
        elif normal[-1:] in ".,;:" and normal[:-1].isalpha():
            ids = self._pretoken(normal[:-1]) + self._pretoken(normal[-1])
        else:
            ids = [i for piece in self.vocabulary.pretoken.findall(normal) for i in self._pretoken(piece)]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= 40:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def _pretoken(self, piece: str) -> list[int]:
        if piece in self.pretokens:
            return self.pretokens[piece]
        transducer, ids, inner = Transducer(self.vocabulary), [], self.inner
        for start in range(0, len(piece), 512):
            data, last = piece[start : start + 512].encode(), start + 512 >= len(piece)
            symbols = [inner[b] for b in data]
            if last:
                symbols[-1] = self.final[data[-1]]
            ids += transducer.feed(symbols, last)
        if len(piece) <= 40:
            if len(self.pretokens) >= CACHED_WORDS:
                self.pretokens.clear()
            self.pretokens[piece] = ids
        return ids

    def _blocks(self, text: str) -> Iterator[str]:
        start = 0
        while start < len(text):
            cut = self.space.search(text, start + BLOCK_CHARS)
            end = cut.start() if cut else len(text)
            yield text[start:end]
            start = end

    def stream(self, text: str) -> Iterator[bytes]:
        """Packed ids of a text, block by block."""
        parts = self.specials.split(text) if self.specials and "<" in text else [text]
        for part in parts:
            if part in self.vocabulary.special:
                yield np.array([self.vocabulary.special[part]], "<u4").tobytes()
                continue
            for block in self._blocks(part):
                # str.split also cuts at four control characters that are no white space here
                words = self.spaces.split(block) if re.search("[\x1c-\x1f]", block) else block.split()
                yield b"".join(map(self.__getitem__, words))


class Decoder:
    """Turns ids back into text, a block at a time; bytes of a split character wait for the rest.

    The vocabulary names no decoder, so tokens are written as they are listed, parted by spaces.
    With readable=True their bytes are restored instead and a word's end becomes a space.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        self.gap, self.started = b"" if readable else b" ", False
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        to_byte = {s: b for b, s in enumerate(byte_symbols())}
        table = [b""] * (max(vocabulary.tokens) + 1)
        for i, token in vocabulary.tokens.items():
            if not readable or token in vocabulary.special:
                table[i] = token.encode()
            else:
                word = token.removesuffix(vocabulary.word_end) if vocabulary.word_end else token
                table[i] = bytes(to_byte[c] for c in word) + b" " * (word != token)
        self.table = table

    def restart(self) -> None:
        """Begin another text."""
        self.started = False
        self.utf8.reset()

    def feed(self, packed: bytes, last: bool = False) -> str:
        """The text that is certain once these ids have been read."""
        table, ids = self.table, np.frombuffer(packed, "<u4").tolist()
        data = self.gap.join([table[i] for i in ids])
        if ids and self.started:
            data = self.gap + data
        self.started |= bool(ids)
        return self.utf8.decode(data, last)


@lru_cache(maxsize=2)
def _machines(path: str) -> tuple[Encoder, Decoder]:
    vocabulary = Vocabulary(path)
    return Encoder(vocabulary), Decoder(vocabulary)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, path: str, decode: bool = True) -> DataFrame:
    """Token ids of every document, and the text that they decode to.

    docs needs doc_id and text; other columns are ignored. Returns doc_id, n_tokens, ids (packed
    little-endian unsigned 32-bit integers) and, with decode, decoded. A null or empty text has no
    tokens and decodes to the empty text. Repeated rows give repeated results. `path` must be
    readable on every machine.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _machines(path)
        schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())] + [("decoded", pa.string())] * decode)
        for batch in batches:
            rows, held = [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                decoder.restart()
                ids, texts = [], []
                for block in encoder.stream(text.as_py() or ""):
                    ids.append(block)
                    if decode:
                        texts.append(decoder.feed(block))
                packed = b"".join(ids)
                row = (doc, len(packed) // 4, packed)
                rows.append((*row, "".join(texts) + decoder.feed(b"", True)) if decode else row)
                held += len(packed) * 3
                if held > OUTPUT_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    columns = "doc_id long, n_tokens long, ids binary" + ", decoded string" * decode
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, columns)
