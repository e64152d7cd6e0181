import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shiftmetrics.llm import token_counts
from shiftmetrics.llm.tokens import tokenizer_file

PATH = tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


@pytest.fixture(scope="module")
def counter():
    return token_counts.PrefixCounter(PATH)


def running(counter, text):
    return np.cumsum(np.frombuffer(b"".join(counter.changes(text)), np.int8), dtype=int).tolist()


@pytest.mark.parametrize("letters", [" ab", "etaoinshr   ", "é中字Σ ▁\n\t\x00<s>/😀", "".join(map(chr, range(32, 400)))])
def test_every_prefix_has_the_library_s_count(counter, library, letters):
    draw = random.Random(5)
    for _ in range(150):
        text = "".join(draw.choices(letters, k=draw.randrange(60)))
        assert running(counter, text) == [len(ids) for ids in library.encode([text[: n + 1] for n in range(len(text))])]


def test_long_runs_without_a_break(counter, library):
    for text in (" " * 5000, "z" * 5000, "the" * 3000 + " " * 40 + "中" * 2000, "\n" * 100):
        assert running(counter, text)[-1] == len(library.encode(text))


def test_documents_and_questions_about_them(odd_docs, corpus, library):
    docs = odd_docs.select("doc_id", "text", "size").unionByName(corpus.select("doc_id", "text"), allowMissingColumns=True)
    counted = token_counts.count_tokens(docs, PATH)
    found = counted.select("doc_id", "n_bytes", "n_tokens", token_counts.characters_within("changes", 40), token_counts.tokens_before("changes", F.lit(7))).collect()
    want = []
    for doc, text in ((r.doc_id, r.text or "") for r in docs.collect()):
        fits = next(n for n in range(min(len(text), 400), -1, -1) if len(library.encode(text[:n])) <= 40)
        want.append((doc, len(text.encode()), len(library.encode(text)), fits, len(library.encode(text[:7]))))
    assert sorted(map(tuple, found)) == sorted(want)


def test_no_documents(odd_docs):
    assert token_counts.count_tokens(odd_docs.limit(0), PATH).collect() == []
