"""Quality rules and the language model on data that they did not see."""

import math
import re
import zlib
from collections import Counter

import numpy as np

from shiftmetrics.llm import language_model, quality


def test_trees_learn_and_keep_their_trends():
    draw = np.random.default_rng(1)
    rows = draw.random((3000, len(quality.FEATURES)))
    good = (rows[:, 2] + 0.5 * (rows[:, 1] > 0.5) < 0.6).astype(float)
    trees = quality.fit(rows[:2000], good[:2000])
    assert ((trees.score(rows[2000:]) > 0.5) == good[2000:]).mean() > 0.93
    steps = np.repeat(rows[:1], 50, axis=0)
    steps[:, 2] = np.linspace(0, 1, 50)
    assert (np.diff(trees.score(steps)) <= 1e-12).all()


def test_quality_on_held_out_documents(spark, data_dir, odd_docs):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    trees = quality.train(docs, labels.where("doc_id % 2 = 0"))
    rows = quality.assess(docs, trees).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in rows]) > 0.95
    odd = quality.assess(odd_docs, trees)
    assert odd.where("base_failed and not kept").count() == odd_docs.count()
    assert quality.keep_good(docs, trees).count() == quality.assess(docs, trees).where("kept").count()


def test_counts_of_a_small_text():
    counts, _ = quality.statistics("a b c a b c\nx | y\nx | y\n\n é$".encode())
    assert counts == [13, 14, 3, 1, 12]


def test_counts_equal_brute_force(corpus):
    for r in corpus.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        lines = [line for line in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        again = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        want = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)), len(again)]
        assert quality.statistics((r.text or "").encode())[0] == want


def test_held_out_documents_are_likelier_under_the_network(corpus, odd_docs):
    rows = language_model.score_documents(corpus).where("held_out").collect()
    assert rows and sum(r.score for r in rows) > sum(r.base_score for r in rows)
    odd = language_model.score_documents(odd_docs).collect()
    assert len(odd) == odd_docs.count() and {r.n_tokens for r in odd if r.doc_id < 3} == {1}


def test_counts_and_base_score_equal_brute_force(corpus, odd_docs):
    docs = corpus.select("doc_id", "text").union(odd_docs.select("doc_id", "text").selectExpr("-doc_id", "text"))
    words = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), None]
    texts = [(r.doc_id, zlib.crc32(str(r.doc_id).encode()) % 10 == 0, words(r.text)) for r in docs.collect()]
    counts = Counter(w for _, held, own in texts if not held for w in own)
    log = lambda w: math.log10((counts[w] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
    want = sorted((doc, held, len(own), sum(w in counts for w in own), counts.total(), sum(map(log, own))) for doc, held, own in texts)
    found = sorted(map(tuple, language_model.score_documents(docs).drop("score").collect()))
    assert [r[:5] for r in found] == [r[:5] for r in want]
    assert np.allclose([r[5] for r in found], [r[5] for r in want], rtol=1e-9)


def test_slots_of_a_model_sum_to_one():
    net = language_model.Network.random()
    state = np.random.default_rng(2).standard_normal((1, language_model.HIDDEN)).astype("f4")
    every = np.arange(language_model.SLOTS)
    assert abs(np.exp(net.output(np.repeat(state, len(every), 0), every)[0]).sum() - 1) < 1e-4
