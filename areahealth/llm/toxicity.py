"""Toxicity by a chain of linear models.

Categories are predicted one after the other: each logistic model sees the words of a text and the
probabilities of the categories before it. In training those probabilities come from models that
have not seen the row (out-of-fold), as they will at prediction.

The models learn from a sample of labelled texts of bounded, stated size. Many tasks count the
features of those texts; the one task that fits gets only the chosen features, never the texts.
Scoring covers every text whole; the fitted weights are a few thousand numbers at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areahealth.llm.words import ALPHANUMERIC, chunks, find_words, mix, span_hashes
from areahealth.session import materialize

#: Labelled texts that the models are fitted on, at most (about: rows are chosen by hash).
TRAINING_ROWS = 10_000
#: Words and word beginnings that a model can weigh, at most.
FEATURES = 1_000
#: A feature occurs in so many of the labelled texts at least.
LEAST_TEXTS = 4
#: Words that more than this share of the labelled texts have say little and cost most.
COMMON_SHARE = 0.5
#: Besides words, their first bytes count: inflected and compound words share them.
BEGINNINGS = (4, 5)
#: Clean texts score far lower and toxic ones far higher, so the exact place matters little.
TOXIC_FROM = 0.3
FOLDS = 3
#: Values that the hash which samples labels can take; far more than there are labels.
HASHES = 1 << 62
PENALTY = 0.1


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text: document and feature hash, or place in `wanted`."""
    words = find_words(texts, ALPHANUMERIC)
    owner = words.owner()
    maybe = None
    if wanted is not None:
        maybe = np.zeros(1 << 20, dtype=bool)
        maybe[wanted >> np.uint64(44)] = True
    owners, hashes = [], []
    for length in (0, *BEGINNINGS):
        own = words.hashes if not length else mix(span_hashes(words, np.minimum(words.end, words.start + length)) + np.uint64(length))
        keep = slice(None) if maybe is None else np.flatnonzero(maybe[own >> np.uint64(44)])
        owners.append(owner[keep])
        hashes.append(own[keep])
    owner, found = np.concatenate(owners), np.concatenate(hashes)
    if wanted is not None:
        at = np.minimum(np.searchsorted(wanted, found), max(len(wanted) - 1, 0))
        same = wanted[at] == found if len(wanted) else np.zeros(len(found), dtype=bool)
        both = np.unique(owner[same] * max(len(wanted), 1) + at[same])
        return both // max(len(wanted), 1), both % max(len(wanted), 1)
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(found) != 0)])[: len(found)]
    return owner[new], found[new]


def probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit(rows: np.ndarray, columns: np.ndarray, extra: np.ndarray, target: np.ndarray, n_columns: int, steps: int = 300) -> np.ndarray:
    """Weights of a penalised logistic model: the intercept, `extra` columns, then features.

    `rows` and `columns` are the places of ones in a sparse matrix. Accelerated gradient descent
    with a step that bounds the curvature.
    """
    dense = np.column_stack([np.ones(len(target)), extra])
    per_row = np.bincount(rows, minlength=len(target)) + (dense**2).sum(axis=1)
    weights = np.zeros(dense.shape[1] + n_columns)
    scale = 1 / np.sqrt(np.concatenate([(dense**2).sum(axis=0), np.bincount(columns, minlength=n_columns)]) + PENALTY)
    look, before, momentum = weights, weights, 1.0
    rate = 4 / max(per_row.max() ** 0.5 * 2, 4.0)
    k = dense.shape[1]
    for _ in range(steps):
        plain = look * scale
        score = dense @ plain[:k] + np.bincount(rows, plain[k:][columns], minlength=len(target))
        miss = probability(score) - target
        slope = np.concatenate([dense.T @ miss, np.bincount(columns, miss[rows], minlength=n_columns)]) + PENALTY * plain * (np.arange(len(plain)) > 0)
        weights = look - rate * slope * scale
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        look, before, momentum = weights + (momentum - 1) / following * (weights - before), weights, following
    return weights * scale


@dataclass(frozen=True)
class Chain:
    """Fitted models by category, over shared features."""

    categories: tuple[str, ...]
    features: np.ndarray
    weights: tuple[np.ndarray, ...]

    def predict(self, rows: np.ndarray, columns: np.ndarray, n_rows: int) -> np.ndarray:
        """One column of probabilities for each category."""
        out = np.zeros((n_rows, 0))
        for weights in self.weights:
            k = 1 + out.shape[1]
            score = weights[0] + out @ weights[1:k] + np.bincount(rows, weights[k:][columns], minlength=n_rows)
            out = np.column_stack([out, probability(score)])
        return out


def fit_chain(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, n_columns: int) -> list[np.ndarray]:
    """Weights of each category's model, from the texts' features (row, column) and 0/1 labels by category."""
    n = len(labels)
    fold = np.arange(n) % FOLDS
    earlier, weights = np.zeros((n, 0)), []
    for target in labels.T:
        weights.append(fit(rows, columns, earlier, target, n_columns))
        unseen = np.zeros(n)
        for k in range(FOLDS):
            train, test = fold != k, fold == k
            renumber = np.cumsum(train) - 1
            own = train[rows]
            part = fit(renumber[rows[own]], columns[own], earlier[train], target[train], n_columns)
            d = 1 + earlier.shape[1]
            score = part[0] + earlier @ part[1:d] + np.bincount(rows, part[d:][columns], minlength=n)
            unseen[test] = probability(score)[test]
        earlier = np.column_stack([earlier, unseen])
    return weights


def choose_features(texts: DataFrame, targets: list[str]) -> np.ndarray:
    """Hashes of the features that tell the 0/1 columns `targets` apart best, in ascending order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                owner, found = features(part.column("text"))
                known, place, counts = np.unique(found, return_inverse=True, return_counts=True)
                hits = [np.bincount(place, part.column(c).to_numpy()[owner], minlength=len(known)) for c in targets]
                yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(counts), *(pa.array(x, pa.float64()) for x in hits)], ["feature", "n", *targets])

    totals = texts.agg(F.count("*").alias("n"), *[F.avg(c).alias(c) for c in targets]).first()
    if not totals["n"]:
        return np.zeros(0, dtype=np.uint64)
    found = texts.select("text", *targets).mapInArrow(count, ", ".join(["feature long, n long", *(f"{c} double" for c in targets)]))
    found = found.groupBy("feature").agg(*[F.sum(c).alias(c) for c in ("n", *targets)]).filter(F.col("n").between(LEAST_TEXTS, COMMON_SHARE * totals["n"]))

    def strength(target: str) -> Column:
        share = totals[target]
        beyond = F.col(target) - F.col("n") * share
        return beyond * beyond / F.greatest(F.col("n") * share * (1 - share), F.lit(1e-9))

    found = found.select("feature", F.greatest(F.lit(0.0), *map(strength, targets)).alias("strength")).filter("strength > 0")
    # hashes have no sign: as longs, the upper half of them is negative
    best = found.orderBy(F.desc("strength"), F.col("feature") < 0, "feature").limit(FEATURES).collect()
    return np.sort(np.array([r.feature for r in best], dtype=np.int64).view(np.uint64))


def train(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text", most_rows: int = TRAINING_ROWS) -> Chain:
    """Fit a chain for 0/1 label columns, in the order given, on about `most_rows` texts at most.

    Rows with a null label are left out; of labels that share an id, the largest count.
    """
    known = labels.dropna(subset=[id_col, *categories]).groupBy(F.col(id_col).alias("_id")).agg(*[F.max(F.col(c).cast("double")).alias(f"_{i}") for i, c in enumerate(categories)])
    share = min(1.0, most_rows / max(known.count(), 1))
    sample = known.filter(F.pmod(F.xxhash64("_id"), F.lit(HASHES)) < int(HASHES * share))
    texts = docs.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").alias("text"))
    targets = [f"_{i}" for i in range(len(categories))]
    # bounded: `most_rows` rows of an id and a few numbers
    texts = texts.join(F.broadcast(sample), "_id").select("text", *targets, F.xxhash64("_id", "text").alias("_order"))
    texts = materialize(texts, "labelled-texts")
    chosen = choose_features(texts, targets)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                rows, columns = features(part.column("text"), chosen)
                ends = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
                own = pa.ListArray.from_arrays(ends, columns.astype(np.int32))
                yield pa.RecordBatch.from_arrays([own, *(part.column(c) for c in (*targets, "_order"))], ["features", *targets, "_order"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if parts:
            lengths, columns = (np.concatenate(x) for x in zip(*((p.column("features").value_lengths(), p.column("features").flatten()) for p in parts), strict=True))
            labels = np.concatenate([np.column_stack([p.column(c) for c in targets]) for p in parts])
            weights = fit_chain(np.repeat(np.arange(len(labels)), lengths), columns.astype(np.int64), labels, len(chosen))
            yield pa.RecordBatch.from_arrays([pa.array([[w.tobytes() for w in weights]])], ["weights"])

    marked = texts.mapInArrow(mark, ", ".join(["features array<int>", *(f"{c} double" for c in targets), "_order long"]))
    # in a fixed order, so that every run has the same folds and weights
    fitted = marked.repartition(1).sortWithinPartitions("_order").mapInArrow(run, "weights array<binary>").collect()
    if not fitted:
        return Chain(tuple(categories), chosen, tuple(np.array([-30.0, *[0.0] * i]) for i in range(len(categories))))
    return Chain(tuple(categories), chosen, tuple(np.frombuffer(w) for w in fitted[0].weights))


def score(docs: DataFrame, chain: Chain, text_col: str = "text") -> DataFrame:
    """Add a probability `p_<category>` for every category. Null text is empty; all rows stay."""
    added = [f"p_{c}" for c in chain.categories]
    kept = [c for c in docs.columns if c not in added]
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), *(f"`{c}` double" for c in added)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text_col):
                found = chain.predict(*features(part.column(text_col), chain.features), part.num_rows)
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, found.T)], [*kept, *added])

    return docs.select(*[f"`{c}`" for c in kept]).mapInArrow(run, schema)
