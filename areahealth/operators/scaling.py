"""Percentile bounds, robust normalisation, imputation and standardisation.

Fit steps aggregate to a small parameter table (one row overall, or one row
per year); apply steps join it back or read it as a scalar subquery. The
inputs are area-year panels, whose size is bounded by the number of areas
times years, so exact percentiles are the default; an approximate sketch is
offered for panels too large to hold a group's values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areahealth.functions.codes import clip_range
from areahealth.session import materialize

MIN_VALUES = 10
#: Values of a group that one task may sort, and steps between bounds that are counted at once.
MOST_VALUES = 100_000
STEPS = 1000


def percentile_bounds(df: DataFrame, columns: Iterable[str], low: float = 0.05, high: float = 0.95, approx_accuracy: int | None = None) -> DataFrame:
    """One row with ``<c>_n``, ``<c>_lo`` and ``<c>_hi`` for every column.

    Exact bounds interpolate linearly between closest ranks (values 1..10
    give 1.45 and 9.55). ``approx_accuracy`` switches to Spark's mergeable
    quantile sketch, whose rank error is at most ``n / accuracy``.

    The columns are reshaped to ``(column, value)`` rows and aggregated per
    column, so each column's exact percentile is merged in its own task
    rather than all of them in one; the per-column results are then folded
    into one row.
    """
    columns = list(columns)
    entries = [F.struct(F.lit(i).alias("__k"), F.col(c).cast("double").alias("__v")) for i, c in enumerate(columns)]
    long = df.select(F.inline(F.array(*entries)))
    x = F.col("__v")
    if approx_accuracy:
        q = F.percentile_approx(x, [low, high], approx_accuracy)
    else:
        q = F.percentile(x, F.array(F.lit(low), F.lit(high)))
    per = long.groupBy("__k").agg(F.count(x).alias("__n"), q.alias("__q"))
    out = []
    for i, c in enumerate(columns):
        mine = F.col("__k") == i
        out += [
            F.coalesce(F.max(F.when(mine, F.col("__n"))), F.lit(0)).cast("long").alias(f"{c}_n"),
            F.max(F.when(mine, F.col("__q")[0])).alias(f"{c}_lo"),
            F.max(F.when(mine, F.col("__q")[1])).alias(f"{c}_hi"),
        ]
    return per.agg(*out)


def normalize_column(x: Column, n: Column, lo: Column, hi: Column, invert: bool = False, min_values: int = MIN_VALUES) -> Column:
    """``(x - lo) / (hi - lo)`` clipped to 0-1, with the index's fallbacks.

    Fewer than ``min_values`` values give null on every row; equal bounds
    give 0.5 on every row, including rows whose input is null.
    """
    scaled = clip_range((x - lo) / (hi - lo), 0.0, 1.0)
    if invert:
        scaled = F.lit(1.0) - scaled
    return F.when(n < min_values, F.lit(None).cast("double")).when(lo == hi, F.lit(0.5)).otherwise(scaled)


def robust_normalize(df: DataFrame, columns: Iterable[str], invert: Iterable[str] = (), low: float = 0.05, high: float = 0.95, suffix: str = "_norm", prefer_smoothed: str | None = None, min_values: int = MIN_VALUES, approx_accuracy: int | None = None, keep: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Add ``<c>_norm`` for each column, scaled between its pooled P5 and P95.

    With ``prefer_smoothed`` (a suffix such as ``_suavizado``) the smoothed
    column is normalised where it exists. Bounds pool all rows (all areas and
    years) and are read back as one struct-valued scalar subquery, so no join
    is needed. ``keep``, when given, stores the one-row bounds table and
    returns its stored copy, so the fit is not rerun by the subquery.
    """
    columns = list(columns)
    invert = set(invert)
    sources = {}
    for c in columns:
        src = c + prefer_smoothed if prefer_smoothed and (c + prefer_smoothed) in df.columns else c
        sources[c] = src
    bounds = percentile_bounds(df, [sources[c] for c in columns], low, high, approx_accuracy)
    if keep is not None:
        bounds = keep(bounds, "bounds")
    # The subquery is placed once as a column; every bound then reads that column.
    staged = df.withColumn("__bounds", bounds.select(F.struct(*bounds.columns).alias("b")).scalar())
    packed = F.col("__bounds")
    new = {}
    for c in columns:
        s = sources[c]
        new[c + suffix] = normalize_column(
            F.col(s).cast("double"), packed[f"{s}_n"], packed[f"{s}_lo"], packed[f"{s}_hi"], c in invert, min_values
        )
    return staged.withColumns(new).drop("__bounds")


def group_medians(df: DataFrame, columns: Iterable[str], group: str = "ano") -> DataFrame:
    """Exact median of each column per group (null for an all-null column).

    Columns are reshaped to ``(group, column, value)`` rows so that each
    column's median is merged in its own task, then folded back to one row
    per group.
    """
    columns = list(columns)
    if not columns:
        return df.select(group).distinct()
    entries = [F.struct(F.lit(i).alias("__k"), F.col(c).cast("double").alias("__v")) for i, c in enumerate(columns)]
    long = df.select(group, F.inline(F.array(*entries)))
    per = long.groupBy(group, "__k").agg(F.median("__v").alias("__m"))
    return per.groupBy(group).agg(*[F.max(F.when(F.col("__k") == i, F.col("__m"))).alias(f"{c}__med") for i, c in enumerate(columns)])


def median_impute(df: DataFrame, columns: Iterable[str], group: str = "ano") -> DataFrame:
    """Fill nulls with the column's median within the group.

    A column whose values are all null in a group stays null there (it is
    dropped from that group's computation downstream).
    """
    columns = list(columns)
    meds = group_medians(df, columns, group)
    joined = df.join(meds, group, "left")
    return joined.withColumns({c: F.coalesce(F.col(c).cast("double"), F.col(f"{c}__med")) for c in columns}).drop(
        *[f"{c}__med" for c in columns]
    )


def group_moments(df: DataFrame, columns: Iterable[str], group: str = "ano") -> DataFrame:
    """Per group: mean, population standard deviation, min and max of each column."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_pop(x).alias(f"{c}__sd"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    return df.groupBy(group).agg(*aggs)


def standardize(df: DataFrame, columns: Iterable[str], group: str = "ano", outputs: Iterable[str] | None = None) -> DataFrame:
    """Per-group z-scores with the population standard deviation.

    A column constant within the group (``min = max``) becomes 0; testing
    the range rather than the variance avoids dividing by rounding noise.
    """
    columns = list(columns)
    outputs = list(outputs) if outputs is not None else columns
    joined = df.join(group_moments(df, columns, group), group, "left")
    z = {}
    for c, o in zip(columns, outputs):
        x = F.col(c).cast("double")
        z[o] = F.when(x.isNull(), F.lit(None).cast("double")).when(
            F.col(f"{c}__min") == F.col(f"{c}__max"), F.lit(0.0)
        ).otherwise((x - F.col(f"{c}__mean")) / F.col(f"{c}__sd"))
    extra = [f"{c}__{s}" for c in columns for s in ("mean", "sd", "min", "max")]
    return joined.withColumns(z).drop(*extra)


def order_statistics(values: DataFrame, wanted: DataFrame, most_values: int = MOST_VALUES) -> DataFrame:
    """The value at each wanted place of a group in sorted order, without sorting a whole group.

    ``values`` has ``group`` and ``value`` (no nulls), ``wanted`` has ``group`` and ``place``, from 0.
    Each pass counts the values in equal steps between the bounds of a place and goes on with the step
    that holds it, so bounds close in on the value. A step that holds ``most_values`` at most is
    sorted. Returns ``wanted`` with ``value``.
    """
    keys = ["group", "place"]
    bounds = values.groupBy("group").agg(F.min("value").alias("low"), F.max("value").alias("high"), F.count("value").alias("n"))
    wanted = materialize(wanted.select(keys).distinct().join(bounds, "group").withColumn("before", F.lit(0).cast("long")), "places")
    while not wanted.where((F.col("n") > most_values) & (F.col("low") < F.col("high"))).isEmpty():
        inside = values.join(wanted.where((F.col("n") > most_values) & (F.col("low") < F.col("high"))), "group").where("value between low and high")
        # halves first, so that the widest bounds do not overflow
        step = F.floor((F.col("value") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2) * STEPS)
        counts = inside.groupBy(*keys, "before", step.alias("step")).agg(F.min("value").alias("low"), F.max("value").alias("high"), F.count("value").alias("n"))
        # a place has at most STEPS + 1 rows here
        upto = F.sum("n").over(Window.partitionBy(*keys).orderBy("step"))
        counts = counts.withColumn("upto", F.col("before") + upto).where((F.col("upto") > F.col("place")) & (F.col("upto") - F.col("n") <= F.col("place")))
        narrowed = counts.select(*keys, "low", "high", "n", (F.col("upto") - F.col("n")).alias("before"))
        wanted = materialize(wanted.where((F.col("n") <= most_values) | (F.col("low") == F.col("high"))).unionByName(narrowed), "places")
    left = values.join(wanted.where("low < high"), "group").where("value between low and high")
    sorted_values = F.array_sort(F.collect_list("value"))
    found = left.groupBy(*keys, "before").agg(F.get(sorted_values, (F.col("place") - F.col("before")).cast("int")).alias("value"))
    return wanted.where("low = high").select(*keys, F.col("low").alias("value")).unionByName(found.select(*keys, "value"))


def exact_percentiles(df: DataFrame, column: str, shares: Iterable[float], group: str = "ano", most_values: int = MOST_VALUES) -> DataFrame:
    """``(group, p0, p1, ...)``: percentiles by linear interpolation between closest ranks, per group.

    Values 1 to 10 have 1.45 at a share of 0.05. No task holds more than ``most_values`` values of
    a group. Nulls are left out; a group without values has no row.
    """
    shares = list(shares)
    values = df.select(F.struct(group).alias("group"), F.col(column).cast("double").alias("value")).dropna(subset=["value"])
    values = materialize(values, "values")
    share = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(q)).alias("q")) for i, q in enumerate(shares)]))
    places = values.groupBy("group").count().select("group", "count", share.alias("of"))
    at = F.col("of.q") * (F.col("count") - 1)
    places = places.select("group", "of.i", F.floor(at).alias("below"), F.ceil(at).alias("above"), (at - F.floor(at)).alias("part"))
    wanted = places.select("group", F.explode(F.array("below", "above")).alias("place"))
    found = materialize(order_statistics(values, wanted, most_values), "order-statistics")
    for name in ("below", "above"):
        places = places.join(found.select("group", F.col("place").alias(name), F.col("value").alias(f"{name}_value")), ["group", name])
    low, high = F.col("below_value"), F.col("above_value")
    value = F.when(F.col("part") < 0.5, low + (high - low) * F.col("part")).otherwise(high - (high - low) * (1 - F.col("part")))
    wide = places.groupBy("group").agg(*[F.max(F.when(F.col("i") == i, value)).alias(f"p{i}") for i in range(len(shares))])
    return wide.select(f"group.{group}", *[f"p{i}" for i in range(len(shares))])


def rescale_score(df: DataFrame, column: str, output: str | None = None, group: str = "ano", low: float = 0.01, high: float = 0.99) -> DataFrame:
    """Map each group's P1-P99 range of a score to 0-100 and clip.

    Equal bounds leave the score unscaled (then clipped).
    """
    out = output or column
    bounds = exact_percentiles(df, column, [low, high], group).withColumnsRenamed({"p0": "lo", "p1": "hi"})
    joined = df.join(bounds, group, "left")
    x = F.col(column).cast("double")
    scaled = F.when(F.col("hi") > F.col("lo"), (x - F.col("lo")) / (F.col("hi") - F.col("lo")) * 100).otherwise(x)
    return joined.withColumn(out, clip_range(scaled, 0.0, 100.0)).drop("lo", "hi")
