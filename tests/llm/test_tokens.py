import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shiftmetrics.llm import tokens


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokens.tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(tokens.Vocabulary(tokens.tokenizer_file()))


def encoded(encoder, text):
    return np.frombuffer(b"".join(encoder.stream(text)), "<u4").tolist()


def test_same_ids_as_the_library_on_random_text(encoder, library):
    draw = random.Random(1)
    letters = [chr(c) for c in range(0x250)] + list("̧́Σς中字 　😀가K")
    for _ in range(1500):
        text = "".join(draw.choices(letters, k=draw.randrange(30))) + draw.choice(["", "<|endoftext|>", " it's", "<|x"])
        assert encoded(encoder, text) == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("letters", ["ab", "a", "tionreasth", "é中"])
def test_long_words_stream_with_bounded_lookahead(encoder, library, letters):
    text = "".join(random.Random(2).choices(letters, k=5000))
    assert encoded(encoder, text) == library.encode(text, add_special_tokens=False).ids
    transducer = tokens.Transducer(encoder.vocabulary)
    for symbol in text.encode():
        transducer.feed([encoder.inner[symbol]])
        assert len(transducer.held) <= 2 * encoder.vocabulary.lookahead


def test_documents_round_trip(odd_docs, corpus, library):
    docs = odd_docs.select("doc_id", "text").union(corpus.select("doc_id", "text"))
    texts = sorted((r.doc_id, r.text or "") for r in docs.collect())
    found = sorted((r.doc_id, r.n_tokens, bytes(r.ids), r.decoded) for r in tokens.encode_documents(docs, tokens.tokenizer_file()).collect())
    want = [(i, library.encode(t, add_special_tokens=False).ids) for i, t in texts]
    assert sorted((i, len(x), np.array(x, "<u4").tobytes(), library.decode(x, skip_special_tokens=False)) for i, x in want) == found


def test_readable_text_waits_for_split_characters(encoder):
    decoder = tokens.Decoder(encoder.vocabulary, readable=True)
    packed = b"".join(encoder.stream("été 😀 ok"))
    assert "".join(decoder.feed(packed[i : i + 4]) for i in range(0, len(packed), 4)) == "été 😀 ok "
