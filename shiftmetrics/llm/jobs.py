"""Ready-made jobs over a folder of Parquet tables; each takes (spark, folder).

They read `documents` (doc_id, text, lang, source, n_chars) whole and reduce the operators' texts,
spans and ids to a row of digests and counts per document, for reports and comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.llm import fingerprints, language_model, licenses, mixing, personal_data, quality, repeats, search, secret_scan, token_counts, tokens
from shiftmetrics.llm.near_duplicates import group_near_duplicates


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text and decode it again: token counts with digests of the ids and the text."""
    found = tokens.encode_documents(documents(spark, folder), tokens.tokenizer_file())
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _span_report(found: DataFrame, spans: str, base: str, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of base spans by kind, their digest, and the list of all spans."""
    sure = F.filter(spans, lambda s: s[base])
    named = F.transform(sure, lambda s: s["kind"])
    counts = [(F.size(named) - F.size(F.array_remove(named, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), *counts, F.sha2(_listed(sure).cast("binary"), 256).alias("base_sha256"), _listed(F.col(spans)).alias("spans"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text: counts of patterns, and spans of patterns and random field."""
    return _span_report(personal_data.find_personal_data(documents(spark, folder)), "spans", "by_pattern", personal_data.KINDS)


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every text: labels, where the basic phrases stand, and a score."""
    base = F.filter("places", lambda p: p["by_base"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(base, lambda p: p["start"])
    return licenses.find_licenses(documents(spark, folder)).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"), "score",
    )


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text and of an edited one, and how alike they are."""
    found = fingerprints.compare_with_edits(documents(spark, folder))
    return found.select(
        "doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next", F.size("changed").alias("n_changed"),
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text: counts of the basic kinds, and the spans of all."""
    docs = documents(spark, folder).select("doc_id", "text")
    return _span_report(secret_scan.find_secrets(docs), "secrets", "by_base", tuple(r.kind for r in secret_scan.RULES if r.base))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every text and whether to keep it, after learning from `labels`."""
    docs = documents(spark, folder)
    return quality.assess(docs, quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    planned = mixing.plan_mix(documents(spark, folder).select("doc_id", "source", "text"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "shards")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that stand in an earlier document too, with their offsets."""
    return repeats.find_repeats(documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their two-word shingles."""
    return group_near_duplicates(documents(spark, folder), width=2)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every text under word counts and under a recurrent network."""
    return language_model.score_documents(documents(spark, folder))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def token_totals(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every text, and how many of its characters fit if it has more than `limit` tokens."""
    counted = token_counts.count_tokens(documents(spark, folder), tokens.tokenizer_file("piece_bpe_32k.model"))
    over = F.col("n_tokens") > limit
    return counted.select("doc_id", "n_bytes", "n_tokens", over.alias("over_limit"), token_counts.characters_within(F.when(over, F.col("changes")), limit).alias("fitting_chars"))
