"""Jobs that apply the text operators to whole tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areahealth.llm import benchmark_overlap, byte_pairs, katz, line_runs, near_duplicates, phrases, quality_rules, repeated_bytes, secret_scan, token_counts, toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rule_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    rows = quality_rules.ledger(table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE_POLICY)).alias("base_failed"),
        quality_rules.passes(quality_rules.STANDARD_POLICY).alias("kept"),
        "failed_rules",
    )


def credential_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of every document: counts by kind, spans, and how many look live."""
    rows = secret_scan.scan(table(spark, folder, "documents"))
    base = [kind.name for kind in secret_scan.BASE_KINDS]
    of_kind = lambda name: F.filter("found", lambda s: s["kind"] == name)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return rows.select(
        "doc_id",
        *[F.size(of_kind(name)).cast("long").alias(f"n_{name}") for name in base],
        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level tokens of every document, and the text that they decode to, as digests."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    rows = byte_pairs.round_trip(docs, tokenizer_file("byte_bpe_50k.json"), ids=False)
    return rows.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a context of 2,048."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json")).withColumn("over_limit", F.col("n_tokens") > 2048)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    rows = benchmark_overlap.find_overlaps(docs, table(spark, folder, "benchmark"))
    return rows.select(
        "doc_id", "n_words", benchmark_overlap.n_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), benchmark_overlap.contaminated().alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document, on four-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), width=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without later copies of passages, and how many lines have gone."""
    return line_runs.remove_repeats(table(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def toxicity_chain(spark: SparkSession, folder: str) -> toxicity.Chain:
    """Models for the categories of the labels: poor quality first, then toxicity."""
    labels = table(spark, folder, "labels").withColumn("low_quality", 1 - F.col("quality"))
    return toxicity.train(table(spark, folder, "documents"), labels, ["low_quality", "toxic"])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Category probabilities of every document, and whether it is toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score(docs, toxicity_chain(spark, folder)).drop("text").withColumn("toxic", F.col("p_toxic") >= toxicity.TOXIC_FROM)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document under a model of four fifths of them, chosen by a hash of the id."""
    docs = table(spark, folder, "documents").select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 5 == 1).alias("held_out"))
    return katz.score(docs, "held_out")


def repeated_stretches(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one has too, and a digest of the rest."""
    rows = repeated_bytes.find_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return rows.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("remaining", 256).alias("kept_sha256"))


def best_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two and three words that hold together best, by language."""
    return phrases.mine_phrases(table(spark, folder, "documents"))
