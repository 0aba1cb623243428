"""Remove runs of lines that repeat an earlier run, within a document or across the corpus.

A document is a sequence of lines, each named by a hash. A run of lines gets a hash made of those of
its parts, so equal runs have equal names wherever they are, and grouping by name finds all copies.
Of each group the first copy stays and later ones go.

A repeated run of any length is covered by the shortest long-enough runs that begin at each of its
lines and those that end there, so looking at these finds every maximal repeated run in one
shuffle of names, whatever the number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areahealth.llm.words import byte_class, chunks, find_words, mix

#: Least words in a run that counts as a passage.
MIN_WORDS = 50

NOT_LINE_END = byte_class(b"\n")


def run_names(names: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A name for each run of lines from `first` to `last`, equal for equal runs.

    Level k holds the names of all runs of 2**k lines; a run takes the names of the two runs of the
    greatest such length that cover it.
    """
    length = last - first + 1
    out = np.zeros(len(first), dtype=np.uint64)
    width = 1
    while len(first) and width <= length.max():
        own = (length >= width) & (length < 2 * width)
        left, right = names[first[own]], names[last[own] - width + 1]
        out[own] = mix(mix(left + length[own].astype(np.uint64)) + right)
        names = mix(mix(names[:-width]) + names[width:]) if len(names) > width else names[:0]
        width *= 2
    return out


def passages(texts: pa.Array, min_words: int) -> tuple[np.ndarray, ...]:
    """The shortest runs of at least `min_words` words, by first and by last line.

    Gives for each run its document, name, and first and last line number in the text. Lines
    without words belong to no run but may lie inside one.
    """
    lines = find_words(texts, NOT_LINE_END, fold_case=False)
    words = find_words(texts)
    upto = np.searchsorted(words.start, lines.start)
    size = np.diff(np.append(upto, len(words.start)))
    # words of the next document's first line never count for this line: every word lies in a line
    breaks = np.concatenate([[0], np.cumsum(lines.data == 0x0A)])
    number = breaks[lines.start] - np.repeat(breaks[lines.offsets[:-1]], np.diff(lines.first))
    owner = lines.owner()
    real = size > 0
    number, owner, size, names = number[real], owner[real], size[real], lines.hashes[real]
    total = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(len(size))
    end = np.searchsorted(total, total[:-1] + min_words) - 1
    begin = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    first, last = np.concatenate([at, begin]), np.concatenate([end, at])
    inside = (first >= 0) & (last < len(size))
    first, last = first[inside], last[inside]
    same = owner[first] == owner[last]
    first, last = np.unique(np.stack([first[same], last[same]]), axis=1) if same.any() else (first[same], last[same])
    return owner[first], run_names(names, first, last), number[first], number[last]


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """For each (doc, text_hash) with later copies: `runs`, their first and last lines, and `originals`,
    those of first copies that a later one overlaps."""
    doc = docs.schema["doc"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                owner, names, first, last = passages(part.column("text"), min_words)
                owner = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names.view(np.int64)), part.column("doc").take(owner), part.column("text_hash").take(owner), pa.array(first, pa.int32()), pa.array(last, pa.int32())],
                    ["name", "doc", "text_hash", "first", "last"])

    found = docs.select("doc", "text_hash", "text").mapInArrow(run, f"name long, doc {doc}, text_hash long, first int, last int")
    place = F.struct("doc", "text_hash", "first", "last")
    intervals = found.groupBy("name").agg(F.min(place).alias("original"), F.max(place).alias("latest")).filter("original != latest")
    later = found.join(intervals.select("name", "original"), "name").filter(place != F.col("original"))
    # a copy that begins inside its original shares lines with it, and those stay
    inside = F.col("doc").eqNullSafe(F.col("original.doc")) & (F.col("text_hash") == F.col("original.text_hash")) & (F.col("first") <= F.col("original.last"))
    stay = F.when(inside, F.struct("original.first", "original.last"))
    return later.groupBy("doc", "text_hash").agg(F.collect_set(F.struct("first", "last")).alias("runs"), F.collect_set(stay).alias("originals"))


def line_numbers(runs: str) -> Column:
    return F.flatten(F.transform(runs, lambda r: F.sequence(r["first"], r["last"])))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Remove later copies of repeated passages from all texts.

    A passage is a run of whole lines with at least `min_words` words; the copy in the least id, and
    there the first, stays whole, even where later copies overlap it. Keeps all rows and columns, with the remaining text, and adds `n_lines`
    (of the original) and `n_removed`. Null texts stay null. Rows that repeat both id and text get the
    same result, as they are one document. Columns with the added names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    rows = docs.select(F.struct(*[f"`{c}`" for c in kept]).alias("row"), F.col(f"`{id_col}`").alias("doc"), F.col(f"`{text_col}`").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    runs = repeated_runs(rows, min_words).select(F.col("doc").alias("of"), F.col("text_hash").alias("of_hash"), "runs", "originals")
    both = rows.join(runs, F.col("doc").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash")), "left")
    lines = F.split("text", "\n")
    removed = F.array_except(line_numbers("runs"), line_numbers("originals"))
    both = both.withColumn("gone", F.when(F.col("runs").isNotNull(), removed))
    # marks in order of lines make each line's test one look-up
    marks = F.when(F.col("gone").isNotNull(), F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone"))
    left = F.array_join(F.transform(marks, lambda i: F.get(F.col("lines"), i)), "\n")
    both = both.withColumn("lines", F.when(F.col("gone").isNotNull(), lines))
    text = F.when(F.col("gone").isNotNull(), left).otherwise(F.col("text"))
    return both.select(
        *[(text if c == text_col else F.col("row")[c]).alias(c) for c in kept],
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
    )
