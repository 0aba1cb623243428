"""Prepare a text corpus for training: filter, deduplicate, decontaminate and encode.

`STAGES` are applied in order to the `documents` table. Each takes (spark, docs, folder), where the
folder holds the other tables, and works on all that the stage before it kept. Between stages the
texts are written to the session's shared folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areahealth.llm import benchmark_overlap, byte_pairs, line_runs, near_duplicates, toxicity
from areahealth.llm.queries import table, tokenizer_file
from areahealth.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the models fitted on the labelled ones find toxic."""
    labels = table(spark, folder, "labels").withColumn("low_quality", 1 - F.col("quality"))
    chain = toxicity.train(docs, labels, ["low_quality", "toxic"])
    return toxicity.score(docs, chain).filter(F.col("p_toxic") < toxicity.TOXIC_FROM).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut later copies of passages out of the texts; a text that was nothing else goes."""
    rows = line_runs.remove_repeats(docs)
    changed = F.col("n_removed") > 0
    rows = rows.filter(~changed | F.col("text").rlike(r"[^ \t-\r]"))
    return rows.withColumn("n_chars", F.when(changed, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    copies = near_duplicates.near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    rows = benchmark_overlap.find_overlaps(docs, table(spark, folder, "benchmark"), keep_text=True)
    return rows.filter(~benchmark_overlap.contaminated()).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, with the text that they decode to."""
    return byte_pairs.round_trip(docs, tokenizer_file("byte_bpe_50k.json")).withColumnRenamed("decoded", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_repeated_passages),
    ("near-duplicates", keep_one_copy),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the encoded corpus."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
