"""Licence notices in whole documents, found through a positional index of rare words.

Each template has a mandatory key phrase, indexed under its rarest words with their places in it. A
document's own places of those words are shifted to where the phrase would start; only starts that
all of them agree on are candidates, and there the whole phrase is compared.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence notice: its label, its text and the part of it that must be there in full."""

    label: str
    key: str
    text: str = ""
    base: bool = False

    @property
    def words(self) -> list[str]:
        return (self.text or self.key).split()

    @property
    def key_at(self) -> int:
        words, key = self.words, self.key.split()
        return next(i for i in range(len(words)) if words[i : i + len(key)] == key)


TEMPLATES = (
    Template("cc-by", "cc by", base=True),
    Template("gpl", "general public license", base=True),
    Template("reserved", "all rights reserved", base=True),
    Template("apache", "apache license", "licensed under the apache license version 2 0"),
    Template("mit", "mit license", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    Template("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license"),
    Template("agpl", "affero general public license", "under the terms of the gnu affero general public license"),
    Template("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Template("cc0", "cc0 1 0", "cc0 1 0 universal public domain dedication"),
)


def rare_words(templates: tuple[Template, ...], most: int = 2) -> list[list[tuple[int, str]]]:
    """For each template the rarest words of its key phrase, as (place in the phrase, word).

    Rare means: in few templates. Longer words win ties.
    """
    times = Counter(w for t in templates for w in set(t.words))
    rank = lambda key: sorted(enumerate(key), key=lambda x: (times[x[1]], -len(x[1]), x[0]))
    return [rank(t.key.split())[:most] for t in templates]


def words_of(text: Column) -> Column:
    """Words with A-Z in lower case.

    `lower` also turns the Kelvin sign into a plain k, which would make new ASCII words; another
    sign takes its place first.
    """
    return F.regexp_extract_all(F.lower(F.replace(text, F.lit("K"), F.lit("Å"))), F.lit(WORD), F.lit(0))


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Licence notices of every document.

    docs needs doc_id and text; other columns are ignored. Returns doc_id, n_words, places (label,
    start word from 0, by_base) and score: the largest share of a template's words that stand at
    their places around a candidate. A null or empty text has no words, no places and score 0.
    Repeated rows give repeated results.
    """
    anchors = rare_words(templates)
    asked = sorted({w for own in anchors for _, w in own})
    hit = F.transform("words", lambda w, i: F.when(w.isin(asked), F.struct(w.alias("word"), i.alias("at"))))
    split = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words_of(F.coalesce("text", F.lit(""))).alias("words"))
    hits = split.select("doc_id", "words", F.filter(hit, lambda h: h.isNotNull()).alias("hits"))

    def starts(own: list[tuple[int, str]]) -> Column:
        of = lambda place, word: F.transform(F.filter("hits", lambda h: h["word"] == word), lambda h: h["at"] - place)
        return F.array_intersect(of(*own[0]), of(*own[-1]))

    def places(template: Template, own: list[tuple[int, str]]) -> Column:
        key = template.key.split()
        full = lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, len(key)) == F.array(*map(F.lit, key)))
        place = lambda s: F.struct(F.lit(template.label).alias("label"), s.cast("long").alias("start"), F.lit(template.base).alias("by_base"))
        return F.transform(F.filter(starts(own), full), place)

    def agreement(template: Template, own: list[tuple[int, str]]) -> Column:
        words, share = template.words, 1.0 / len(template.words)
        there = lambda s, i, w: F.when(F.get("words", s - template.key_at + i) == w, share).otherwise(0.0)
        return F.transform(starts(own), lambda s: sum(there(s, i, w) for i, w in enumerate(words)))

    found = [places(*x) for x in zip(templates, anchors)]
    scores = [agreement(*x) for x in zip(templates, anchors)]
    kind = "array<struct<label: string, start: long, by_base: boolean>>"
    some = F.size("hits") > 0
    return hits.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.when(some, F.concat(*found)).otherwise(F.array().cast(kind)).alias("places"),
        F.when(some, F.least(F.lit(1.0), F.coalesce(F.array_max(F.concat(*scores)), F.lit(0.0)))).otherwise(0.0).alias("score"),
    )
