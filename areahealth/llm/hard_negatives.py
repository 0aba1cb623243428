"""Hard negatives of anchor vectors: rows of other labels that are almost as near as the positives.

The search is Fagin's threshold algorithm. A block of rows has a sorted list for each dimension. The
anchors of a block read the lists together from both ends; each row that turns up gets its exact
integer score with every anchor that still searches. What no list has shown yet can score at most the
threshold, the sum over the lists at the present depth, so an anchor is done once that is below the
last place of each of its results.

Anchors are a fixed fraction of the rows. They meet every block of rows as blocks themselves, and each
pair of blocks returns only the few best rows of each anchor. Tasks read both kinds of blocks from the
shared folder, so the pairs are neither written nor broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areahealth.session import materialize

#: Rows in a block that is searched, and anchors that search it together, about.
BLOCK_ROWS = 1 << 14
BLOCK_ANCHORS = 1 << 9
#: Depth of the first look into the lists; it doubles from there.
FIRST_DEPTH = 64


class SortedLists:
    """Rows of numbers with the order of each dimension, from low to high."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, number: type):
        self.ids, self.labels, self.vectors = ids, labels, vectors.astype(number)
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, self.order, axis=0)

    def search(self, anchors: np.ndarray, choose: Callable[[int, np.ndarray, np.ndarray, float], bool]) -> None:
        """Show each anchor the rows found so far, as places and scores, and the most that any other
        row can score, until `choose` says that this is enough."""
        n, depth = len(self.ids), 0
        seen, places = np.zeros(n, dtype=bool), np.zeros(0, dtype=np.int64)
        left, scores = np.arange(len(anchors)), np.zeros((len(anchors), 0), dtype=self.vectors.dtype)
        while len(left):
            depth = min(n, max(2 * depth, FIRST_DEPTH))
            shown = np.zeros(n, dtype=bool)
            shown[self.order[:depth]] = shown[self.order[n - depth :]] = True
            new = np.flatnonzero(shown & ~seen)
            seen |= shown
            places = np.concatenate([places, new])
            scores = np.concatenate([scores, anchors[left] @ self.vectors[new].T], axis=1)
            threshold = np.maximum(anchors[left], 0) @ self.sorted[n - depth] + np.minimum(anchors[left], 0) @ self.sorted[depth - 1]
            unseen = threshold if len(places) < n else np.full(len(left), -np.inf)
            # no result is complete while the best score so far is below the threshold
            more = scores.max(axis=1) <= unseen
            for i in np.flatnonzero(~more):
                more[i] = not choose(left[i], places, scores[i], unseen[i])
            left, scores = left[more], scores[more]


def best_inside(ids: np.ndarray, scores: np.ndarray, windows: list[tuple[float, float]], most: int) -> list[np.ndarray]:
    """For each window (low, high) the places of the `most` best scores inside, ties by the smaller id."""
    lowest, least_high, highest = min(low for low, _ in windows), min(high for _, high in windows), max(high for _, high in windows)
    some = np.flatnonzero((scores >= lowest) & (scores <= highest))
    # what is below the last place under the lowest window's upper end is in no result
    under = scores[some]
    under = under[under <= least_high]
    if len(under) > most:
        some = some[scores[some] >= np.partition(under, len(under) - most)[len(under) - most]]
    some = some[np.lexsort((ids[some], -scores[some]))]
    ordered = scores[some]
    return [some[(ordered >= low) & (ordered <= high)][:most] for low, high in windows]


def pack(rows: DataFrame, size: int, width: int, kind: np.dtype, name: str) -> DataFrame:
    """Write rows as blocks of up to `size`: their vectors as one matrix, in which short ones end in
    zeros, and the other columns as an array."""
    others = [f for f in rows.schema if f.name != "vector"]

    def block(table: pa.Table) -> pa.RecordBatch:
        vectors = pa.concat_arrays(table.column("vector").chunks)
        sizes = np.diff(vectors.offsets.to_numpy())
        row = np.repeat(np.arange(len(sizes)), sizes)
        matrix = np.zeros((len(sizes), width), dtype=kind)
        matrix[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
        cells = pa.StructArray.from_arrays([pa.concat_arrays(table.column(f.name).chunks) for f in others], [f.name for f in others])
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(cells)], pa.int32()), cells), pa.array([matrix.tobytes()], pa.binary())], [name, f"{name}_vectors"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            table = pa.Table.from_batches([*waiting, batch])
            while table.num_rows >= size:
                yield block(table.slice(0, size))
                table = table.slice(size)
            waiting = table.to_batches() if table.num_rows else []
        if waiting:
            yield block(pa.Table.from_batches(waiting))

    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in others)
    return materialize(rows.mapInArrow(run, f"{name} array<struct<{fields}>>, {name}_vectors binary"), f"{name}-blocks")


def each_pair(rows: DataFrame, queries: DataFrame, search: Callable[[dict[str, pa.Scalar]], pa.RecordBatch], schema: str) -> DataFrame:
    """Let every block of queries search every block of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield search({c: batch.column(c)[i] for c in batch.schema.names})

    # without the hint, blocks that look small are broadcast through the driver
    return rows.crossJoin(queries.hint("shuffle_replicate_nl")).mapInArrow(run, schema)


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90, scale: int = 256,
) -> DataFrame:
    """Find for each anchor its best rows of the same label, and for each of those the hardest negatives.

    A score is the inner product of two vectors after each component x has become floor(scale * x).
    Higher scores come first, ties by the smaller id. An anchor's positives are its first `positives`
    other rows of its label; a positive's negatives are the first `negatives` rows of other labels whose
    score is between `least_percent` and `most_percent` of the positive's.

    Returns `anchor_id`, `positive_id`, `rank` (from 1), `negative_id`, `positive_score` and
    `negative_score`. Rows with a null id, label or vector, or with a component that is null or not
    finite, take no part. A shorter vector counts as if it ended in zeros. Ids are integers;
    of anchor rows that share one, the least by label and vector is the anchor.
    """
    x = F.transform(F.col(f"`{vector_col}`"), lambda v: v.cast("double"))
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").alias("label"), x.alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).dropna(subset=["id", "label", "x"])
    rows = rows.filter(F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    rows = materialize(rows.select("id", "label", F.transform("x", lambda v: F.floor(scale * v)).alias("vector"), "is_anchor"), "whole-vectors")
    width, top = (max(1, x or 0) for x in rows.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first())
    # floating numbers multiply faster; they are used where they hold every score exactly
    number = next((kind for kind, bits in ((np.float32, 24), (np.float64, 53)) if top**2 * width < 2**bits), np.int64)
    kind = np.min_scalar_type(-top - 1)
    searched = pack(rows.select("id", "label", "vector"), BLOCK_ROWS, width, kind, "rows")
    anchors = rows.filter("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first")).select("id", "first.*")

    def asking(queries: DataFrame) -> DataFrame:
        return pack(queries.repartition(max(1, -(-queries.count() // BLOCK_ANCHORS)), "id"), BLOCK_ANCHORS, width, kind, "queries")

    def opened(cells: dict[str, pa.Scalar]) -> tuple[SortedLists, pa.StructArray, np.ndarray, np.ndarray, np.ndarray]:
        """The lists of the rows; the queries with their ids, labels and vectors."""
        matrix = lambda name: np.frombuffer(cells[name].as_py(), dtype=kind).reshape(-1, width)
        column = lambda values, name: values.field(name).to_numpy(zero_copy_only=False)
        own, queries = cells["rows"].values, cells["queries"].values
        lists = SortedLists(column(own, "id"), column(own, "label"), matrix("rows_vectors"), number)
        return lists, queries, column(queries, "id"), column(queries, "label"), matrix("queries_vectors").astype(number)

    def near(cells: dict[str, pa.Scalar]) -> pa.RecordBatch:
        lists, _, ids, labels, vectors = opened(cells)
        found = [()] * len(ids)

        def choose(anchor: int, places: np.ndarray, scores: np.ndarray, unseen: float) -> bool:
            same = np.flatnonzero((lists.labels[places] == labels[anchor]) & (lists.ids[places] != ids[anchor]))
            [best] = best_inside(lists.ids[places[same]], scores[same], [(-np.inf, np.inf)], positives)
            best = same[best]
            found[anchor] = (np.full(len(best), ids[anchor]), lists.ids[places[best]], scores[best])
            return unseen < (scores[best[-1]] if len(best) == positives else -np.inf) or unseen == -np.inf

        lists.search(vectors, choose)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found, strict=True)], ["id", "positive_id", "positive_score"])

    best_first = lambda by, score, other: F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), F.asc(other)))
    same = each_pair(searched, asking(anchors), near, "id long, positive_id long, positive_score long")
    same = same.withColumn("place", best_first(["id"], "positive_score", "positive_id")).filter(F.col("place") <= positives)
    wanted = materialize(anchors.join(same.groupBy("id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "id"), "anchors-with-positives")

    def hard(cells: dict[str, pa.Scalar]) -> pa.RecordBatch:
        lists, queries, ids, labels, vectors = opened(cells)
        goals = queries.field("positives")
        ends = goals.offsets.to_numpy() - goals.offsets[0].as_py()
        goal_ids, goal_scores = (goals.flatten().field(c).to_numpy() for c in ("positive_id", "positive_score"))
        windows = list(zip((-(-least_percent * goal_scores // 100)).tolist(), (most_percent * goal_scores // 100).tolist(), strict=True))
        found = [()] * len(goal_ids)

        def choose(anchor: int, places: np.ndarray, scores: np.ndarray, unseen: float) -> bool:
            other, own = np.flatnonzero(lists.labels[places] != labels[anchor]), range(ends[anchor], ends[anchor + 1])
            enough = True
            for goal, best in zip(own, best_inside(lists.ids[places[other]], scores[other], [windows[g] for g in own], negatives), strict=True):
                best = other[best]
                found[goal] = tuple(np.full(len(best), x) for x in (ids[anchor], goal_ids[goal], goal_scores[goal])) + (lists.ids[places[best]], scores[best])
                # a result that is not full yet can still get all that the window lets in
                enough &= unseen < (scores[best[-1]] if len(best) == negatives else windows[goal][0])
            return enough

        lists.search(vectors, choose)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found, strict=True)], ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    other = each_pair(searched, asking(wanted), hard, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    other = other.withColumn("rank", best_first(["anchor_id", "positive_id"], "negative_score", "negative_id")).filter(F.col("rank") <= negatives)
    return other.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
