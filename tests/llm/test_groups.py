"""Near-duplicates, repeated passages, fingerprints and mixing against brute force."""

import re
from itertools import combinations

import numpy as np

from shiftmetrics.llm import fingerprints, mixing, near_duplicates, repeats


def shingles(text, width=2):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(*(words[i:] for i in range(min(width, len(words)))))) if words else set()


def test_groups_equal_brute_force(corpus):
    texts = {r.doc_id: shingles(r.text) for r in corpus.collect()}
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        both = len(texts[a] & texts[b])
        if both and 100 * both >= 80 * (len(texts[a]) + len(texts[b]) - both) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates.group_near_duplicates(corpus, width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in texts.items()}


def test_many_near_copies_of_one_text_are_one_group(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words[:k] + [f"x{i}"] + words[k + 1 :]) for i in range(700) for k in [i % 100]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.group_near_duplicates(docs, width=2).collect()} == {0}


def test_a_link_is_found_among_texts_that_are_almost_similar_enough(spark):
    texts = []
    for page in range(4):  # two texts of each template share 0.786 of their words, but the last two share 0.805
        for i in range(100):
            own = [f"own{page}-{i}-{k}" for k in range(30)]
            if i >= 98:
                own[:3] = [f"both{page}-{k}" for k in range(3)]
            texts.append(" ".join([f"page{page}-{k}" for k in range(220)] + own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    dropped = near_duplicates.group_near_duplicates(docs, width=1).where("not kept").collect()
    assert {(r.doc_id, r.component_id) for r in dropped} == {(100 * page + 99, 100 * page + 98) for page in range(4)}


def test_pairs_alike_beyond_a_long_boilerplate_are_found(spark):
    texts = []
    for i in range(3000):  # all share 0.75 of their words; the first 400 are pairs that share 0.82
        own = [f"own{i}-{k}" for k in range(20)] if i >= 400 else [f"pair{i // 2}-{k}" for k in range(7)] + [f"own{i}-{k}" for k in range(13)]
        texts.append(" ".join([f"common{k}" for k in range(120)] + own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    dropped = {(r.doc_id, r.component_id) for r in near_duplicates.group_near_duplicates(docs, width=1).where("not kept").collect()}
    assert dropped <= {(i + 1, i) for i in range(0, 400, 2)} and len(dropped) >= 198


def test_no_link_is_lost_in_a_crowded_node(spark):
    texts = []
    for i in range(6000):  # any two share 0.793 of their words, but the first 3000 are pairs that share 0.818
        own = [f"own{i}-{k}" for k in range(15)] if i >= 3000 else [f"pair{i // 2}-{k}" for k in range(2)] + [f"own{i}-{k}" for k in range(13)]
        texts.append(" ".join([f"common{k}" for k in range(115)] + own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    dropped = {(r.doc_id, r.component_id) for r in near_duplicates.group_near_duplicates(docs, width=1).where("not kept").collect()}
    assert dropped == {(i + 1, i) for i in range(0, 3000, 2)}


def test_crowded_texts_are_joined_by_no_more_links_than_needed():
    draw = np.random.default_rng(1)
    sets = [np.unique(np.append(draw.choice(60, 53, replace=False), 100 * i + np.arange(100, 100 + i % 9))).astype(np.uint64) for i in range(300)]
    whole = [set(s.tolist()) for s in sets]
    linked = {(a, b) for a, b in combinations(range(300), 2) if 100 * len(whole[a] & whole[b]) >= 80 * len(whole[a] | whole[b])}
    links = near_duplicates.joining_links(sets, np.arange(300) % 290, 80)
    assert len(linked) > 290 > len(links) and {tuple(sorted(link)) for link in links} <= linked

    def groups(pairs):
        group = list(range(300))
        for a, b in [*pairs, *((i, i + 290) for i in range(10))]:
            group = [group[a] if g == group[b] else g for g in group]
        return {frozenset(i for i in range(300) if group[i] == g) for g in group}

    assert groups(links) == groups(linked)


def test_all_parts_of_a_crowded_group_meet_in_slices(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SLICE", 40 * near_duplicates.LEAST)
    crowded = spark.createDataFrame([(i, 9, i, node) for i in range(400) for node in (-1, -2)], "doc_id long, n_shingles long, label long, node long")
    near = spark.createDataFrame([(i, 0) for i in range(300)], "doc_id long, component_id long")
    blocks = {r.asked_id: set(r.blocks) for r in near_duplicates.crowded_blocks(crowded, near).collect()}
    assert all(blocks[a] & blocks[b] for a, b in combinations(range(400), 2) if b >= 300)
    assert {len(blocks[i]) for i in range(300)} == {3} and {len(blocks[i]) for i in range(300, 400)} == {10}


def test_odd_rows_group(odd_docs):
    found = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(odd_docs).collect()}
    assert found == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7}
    assert near_duplicates.keep_one_of_each(odd_docs).columns == odd_docs.columns
    assert near_duplicates.group_near_duplicates(odd_docs.limit(0)).count() == 0


def test_repeated_passage_is_found_wherever_it_stands(spark, odd_docs):
    passage = " ".join(f"p{i}" for i in range(60))
    other = lambda name, n: " ".join(f"{name}{i}é" for i in range(n))
    docs = spark.createDataFrame([(1, other("a", 30) + " " + passage), (2, other("b", 7) + " " + passage.upper() + " " + other("c", 40)), (3, other("d", 80))], "doc_id long, text string")
    (cut,) = repeats.find_repeats(docs).collect()
    start = len(other("b", 7)) + 1
    assert (cut.doc_id, cut.first_doc_id, cut.start, cut.end) == (2, 1, start, start + len(passage))
    kept = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    text = docs.where("doc_id = 2").first().text
    assert kept[2].text == text[: cut.start] + text[cut.end :] and [tuple(k) for k in kept[2].kept] == [(0, cut.start), (cut.end, len(text))]
    assert repeats.find_repeats(odd_docs).count() == 0
    assert {r.cuts for r in repeats.remove_repeats(docs.selectExpr("*", "7 cuts")).collect()} == {7}


def test_repeats_in_no_rows_and_very_long_texts(spark):
    assert repeats.find_repeats(spark.createDataFrame([], "doc_id int, text string")).count() == 0
    words = [f"w{i}" for i in range(100_000)]
    changed = [w if i % 50 else "x" for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(words)), (None, " ".join(words))], "doc_id long, text string")
    found = repeats.find_repeats(docs).collect()
    assert [(r.start, r.end) for r in found if r.doc_id == 3] == [(0, len(" ".join(words)))]
    assert len(found) == 2001 and {r.doc_id for r in found} == {2, 3}


def repeated_words(texts, width):
    """Per document, the words that plain search over all runs of `width` words marks as repeated."""
    first, marked = {}, {}
    for doc in sorted(texts):
        words = texts[doc].lower().split()
        for i in range(len(words) - width + 1):
            seen = first.setdefault(tuple(words[i : i + width]), (doc, i))
            if seen[0] < doc or i >= seen[1] + width:
                marked.setdefault(doc, set()).update(range(i, i + width))
    return marked


def test_repeats_of_every_length_equal_plain_search(spark, corpus):
    texts = {r.doc_id: r.text.encode("ascii", "ignore").decode() for r in corpus.collect()}
    new = max(texts) + 1
    passages = [[f"q{n}x{i}" for i in range(n)] for n in (19, 20, 21, 25, 30, 51)]
    for n, words in enumerate(passages):
        for copy in range(3):
            texts[new + 3 * n + copy] = " ".join([f"b{n}x{copy}"] * (n + copy) + words + [f"e{n}x{copy}"] * copy)
    texts[new + 100] = "ha " * 90
    texts[new + 101] = " ".join(passages[0] + ["between"] + passages[3] + passages[3])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {}
    for r in repeats.find_repeats(docs).collect():
        before = len(texts[r.doc_id][: r.start].split())
        found.setdefault(r.doc_id, set()).update(range(before, before + len(texts[r.doc_id][r.start : r.end].split())))
    assert found == repeated_words(texts, 20)
    assert found[new + 100] == set(range(20, 90)) and new + 1 not in found and len(found[new + 4]) == 20


def test_fingerprints_of_edits(odd_docs, corpus):
    texts = {r.doc_id: r.text for r in corpus.collect()}
    ids = sorted(texts, reverse=True)
    after = dict(zip(ids, ids[1:] + ids[:1]))
    rows = fingerprints.compare_with_edits(corpus).collect()
    for r in rows:
        k = len(texts[r.doc_id]) // 3
        assert r.edited_text == texts[r.doc_id][: len(texts[r.doc_id]) - k] + texts[after[r.doc_id]][:k]
        assert (r.fingerprint == r.edited_fingerprint) == (r.edited_text == texts[r.doc_id]) == (not r.changed)
    assert len({r.fingerprint for r in rows}) == len(set(texts.values()))
    odd = fingerprints.compare_with_edits(odd_docs).collect()
    assert len(odd) == odd_docs.count() and len({r.fingerprint for r in odd if r.doc_id in (3, 4)}) == 1


def test_mix_meets_targets(spark, corpus, odd_docs):
    rows = mixing.plan_mix(corpus).collect()
    sizes, taken = {}, {}
    for r in rows:
        assert r.copies == len(r.shards) <= 3
        sizes.setdefault(r.source, (r.source_size, r.target))
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
    assert abs(sum(t for _, t in sizes.values()) - sum(s for s, _ in sizes.values())) < 1e-3
    assert all(t <= 3 * s + 1e-6 for s, t in sizes.values())
    assert sum(abs(taken[s] - t) for s, (_, t) in sizes.items()) < 0.1 * sum(taken.values())
    assert mixing.mix(corpus).count() == sum(r.copies for r in rows)
    assert mixing.plan_mix(odd_docs).count() == odd_docs.count() and mixing.mix(odd_docs).columns == odd_docs.columns


def test_targets_reshare_what_small_sources_lack(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.targets(sources).collect()}
    # weights 5, 2, 1, 5: a stops at 30, the other 270 words are shared 2:1:5
    assert {k: round(v, 6) for k, v in found.items()} == {"a": 30.0, "b": 67.5, "c": 33.75, None: 168.75}
