"""Secrets in whole documents, found through an inverted index of trigrams.

A rule's regular expression implies strings that every match contains, and so trigrams that its
document must have. Only trigrams that some rule asks for are indexed. Intersecting their postings
leaves the candidates of each rule, and the expression itself is then run on those alone. A rule
whose matches share no trigram, such as a long hexadecimal number, scans every document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<kind: string, start: long, end: long, by_base: boolean>"
#: Entries gathered at a time.
RUN = 256


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    pattern is a Java regular expression and `group` the part of a match that needs `least`
    characters. words lists alternatives, one of which every match contains in some letter case.
    """

    kind: str
    pattern: str
    words: tuple[str, ...] = ()
    group: int = 0
    least: int = 1
    base: bool = False

    def trigrams(self) -> list[frozenset[str]]:
        """The Boolean query: a document must have all trigrams of at least one set."""
        return sorted({frozenset(w[i : i + 3] for i in range(len(w) - 2)) for w in map(str.lower, self.words)}, key=sorted)


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", ("password", "passwd", "secret", "token", "apikey", "api_key"), 2, 12, True),
    Rule("access", r"AKIA[A-Z0-9]+", ("akia",), 0, 18, True),
    Rule("hex", r"[0-9a-f]{16,}", (), 0, 16, True),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", ("private key-----",)),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", (".eyj",)),
    Rule("repository_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
    Rule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{20,}", ("xoxa-", "xoxb-", "xoxp-", "xoxr-", "xoxs-")),
    Rule("url_login", r"\b[a-z][a-z0-9+]{1,20}://[^\s:/@]{1,100}:[^\s:/@]{6,100}@", ("://",)),
)


def chained(items: Column, step: Callable[[Column, Column], tuple[Column, Column, Column]], made: str) -> Column:
    """Work through an array in order: (end, found), where found has an entry of type `made` for each wanted item.

    step(end, item) gives the next end, an entry and whether it is wanted. Entries are gathered run by run,
    so that an array of any length is not copied for each of them.
    """
    state = lambda end, found: F.named_struct(F.lit("end"), end, F.lit("found"), found)
    none = lambda kind: F.array().cast(f"array<{kind}>")

    def add(at: Column, item: Column) -> Column:
        end, entry, wanted = step(at["end"], item)
        return state(end, F.when(wanted, F.concat(at["found"], F.array(entry))).otherwise(at["found"]))

    def add_run(own: Column, at: Column, i: Column) -> Column:
        run = F.aggregate(F.slice(own, i * RUN + 1, RUN), state(at["end"], none(made)), add)
        return F.transform(F.array(run), lambda r: state(r["end"], F.concat(at["found"], F.array(r["found"]))))[0]

    start = state(F.lit(0).cast("long"), none(f"array<{made}>"))
    count = lambda own: F.sequence(F.lit(0), F.floor(F.size(own) / RUN).cast("int"))
    gathered = F.transform(F.array(items), lambda own: F.aggregate(count(own), start, lambda at, i: add_run(own, at, i)))[0]
    return F.transform(F.array(gathered), lambda at: state(at["end"], F.flatten(at["found"])))[0]


def spans(text: Column, rule: Rule) -> Column:
    """Spans of a rule's matches, leftmost and apart, in code points.

    Splitting at the matches gives the text between them, and lengths add up to offsets.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda x: F.char_length(x) >= rule.least).alias("good"),
    )

    def place(end: Column, part: Column) -> tuple[Column, Column, Column]:
        start = end + part["gap"]
        stop = start + F.coalesce(part["size"], F.lit(0))
        span = F.struct(F.lit(rule.kind).alias("kind"), start.alias("start"), stop.alias("end"), F.lit(rule.base).alias("by_base"))
        return stop, span, F.coalesce(part["good"], F.lit(False))

    return F.when(text.rlike(rule.pattern), chained(parts, place, SPAN)["found"]).otherwise(F.array().cast(f"array<{SPAN}>"))


def postings(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The inverted index: a row for each trigram that a rule asks for and document that has it."""
    asked = sorted({t for rule in rules for query in rule.trigrams() for t in query})
    low = docs.select("doc_id", F.lower("text").alias("text"))
    has = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in asked)))
    return low.select("doc_id", F.explode(has).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Documents that may match: doc_id and the kinds whose trigram query they satisfy.

    The index is cut by document, so partial results of a document meet in one place and a trigram
    that every text has is no hot key.
    """
    asked = sorted({t for rule in rules for query in rule.trigrams() for t in query})
    kinds = {rule.kind: [[asked.index(t) for t in sorted(query)] for query in rule.trigrams()] for rule in rules if rule.words}
    seen = [F.max(F.col("trigram") == t) for t in asked]
    every = lambda have, query: reduce(lambda a, b: a & b, (have[i] for i in query))
    some = lambda have, queries: reduce(lambda a, b: a | b, (every(have, q) for q in queries))
    met = index.groupBy("doc_id").agg(*(s.alias(f"t{i}") for i, s in enumerate(seen)))
    have = [F.col(f"t{i}") for i in range(len(asked))]
    found = F.array_compact(F.array(*(F.when(some(have, queries), F.lit(kind)) for kind, queries in kinds.items())))
    return met.select("doc_id", found.alias("kinds")).where(F.size("kinds") > 0)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """docs with a column `secrets`: spans by start, then rule order, as (kind, start, end, by_base).

    docs needs doc_id and text and keeps its other columns. Offsets count code points and the end is
    exclusive. A null or empty text has no secrets. Documents that share an id are searched for each
    other's candidates too, which changes nothing in the result.
    """
    asked = candidates(postings(docs, rules), rules).select(F.col("doc_id").alias("candidate_id"), F.col("kinds").alias("candidate_kinds"))
    joined = docs.join(asked, docs["doc_id"].eqNullSafe(asked["candidate_id"]), "left")
    text, none = F.coalesce(docs["text"], F.lit("")), F.array().cast(f"array<{SPAN}>")
    own = [spans(text, r) if not r.words else F.when(F.array_contains(asked["candidate_kinds"], r.kind), spans(text, r)).otherwise(none) for r in rules]
    order = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)))
    sortable = F.transform(F.concat(*own), lambda s: F.struct(s["start"], order[s["kind"]].alias("rank"), s["kind"], s["end"], s["by_base"]))
    found = F.transform(F.array_sort(sortable), lambda s: F.struct(s["kind"], s["start"], s["end"], s["by_base"]))
    return joined.select(*(docs[c] for c in docs.columns), found.alias("secrets"))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[SECRET]") -> DataFrame:
    """docs with every secret in text replaced by a mask; nothing else changes.

    Overlapping spans are replaced as one. Other columns keep their values, whatever their names.
    """
    found = find_secrets(docs.select("doc_id", "text", F.struct(*docs.columns).alias("whole_row")), rules)
    length = F.char_length("text").cast("long")
    after = F.named_struct(F.lit("kind"), F.lit(""), F.lit("start"), length, F.lit("end"), length, F.lit("by_base"), F.lit(False))

    def gap(end: Column, span: Column) -> tuple[Column, Column, Column]:
        between = F.struct(end.alias("start"), span["start"].alias("end"))
        return F.greatest(end, span["end"]), between, (span["start"] >= end)

    between = chained(F.concat("secrets", F.array(after)), gap, "struct<start: long, end: long>")["found"]

    def texts(run: Column) -> Column:
        """The texts of neighbouring gaps, cut from the part of the text that they span."""
        first = run[0]["start"]
        part = F.substring("text", (first + 1).cast("int"), (F.element_at(run, -1)["end"] - first).cast("int"))
        return F.transform(F.array(part), lambda own: F.transform(run, lambda g: F.substring(own, (g["start"] - first + 1).cast("int"), (g["end"] - g["start"]).cast("int"))))[0]

    kept = F.transform(F.array(between), lambda own: F.flatten(F.transform(
        F.sequence(F.lit(0), F.floor((F.size(own) - 1) / RUN).cast("int")), lambda i: texts(F.slice(own, i * RUN + 1, RUN)))))[0]
    masked = F.when(F.size("secrets") > 0, F.array_join(kept, mask)).otherwise(F.col("text"))
    return found.select(*(masked.alias(c) if c == "text" else F.col("whole_row").getField(c).alias(c) for c in docs.columns))
