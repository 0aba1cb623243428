"""Empirical-Bayes smoothing of small-area rates.

Small areas have unstable rates: one infant death among 80 births is a rate
of 12.5 per 1,000. Each rate is shrunk toward a gamma prior fitted per state
to the rates of that state's larger areas, pooled over all years. The prior
fit is one aggregate keyed by state (a few dozen rows); applying it is a
join of that small table back onto the panel, which adaptive execution
broadcasts after measuring it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areahealth.functions.catalog import SMOOTHED_INDICATORS

SMALL_AREA_THRESHOLD = 10000
REFERENCE_THRESHOLD = 50000
MIN_REFERENCE_AREAS = 3


def _prior_stats(rate: Column, keep: Column, prefix: str) -> list[Column]:
    r = F.when(keep, rate)
    return [
        F.count(r).alias(f"{prefix}_n"),
        F.avg(r).alias(f"{prefix}_mu"),
        F.var_samp(r).alias(f"{prefix}_v"),
        F.min(r).alias(f"{prefix}_lo"),
        F.max(r).alias(f"{prefix}_hi"),
    ]


def prior_columns(rate: str, denominator: str, reference_threshold: float = REFERENCE_THRESHOLD, tag: str = "") -> list[Column]:
    """Aggregates for one prior: statistics of reference areas and of all areas."""
    r, d = F.col(rate).cast("double"), F.col(denominator)
    return _prior_stats(r, r.isNotNull() & (d >= reference_threshold), f"ref{tag}") + _prior_stats(r, r.isNotNull(), f"all{tag}")


def prior_select(tag: str = "", min_reference: int = MIN_REFERENCE_AREAS) -> dict[str, Column]:
    """Choose reference or all-area statistics and derive ``alpha`` and ``beta``.

    Reference areas are used when at least ``min_reference`` qualify. There
    is no prior with fewer than two rates, a zero mean or no spread; spread
    is tested as ``min = max`` so that rounding in a distributed variance
    cannot fake one.
    """
    use_ref = F.col(f"ref{tag}_n") >= min_reference

    def pick(stat: str) -> Column:
        return F.when(use_ref, F.col(f"ref{tag}_{stat}")).otherwise(F.col(f"all{tag}_{stat}"))

    n, mu, v, lo, hi = (pick(s) for s in ("n", "mu", "v", "lo", "hi"))
    valid = (n >= 2) & (mu != 0) & (lo != hi) & (v != 0)
    return {
        f"n{tag}": F.when(valid, n),
        f"mu{tag}": F.when(valid, mu),
        f"v{tag}": F.when(valid, v),
        f"alpha{tag}": F.when(valid, mu * mu / v),
        f"beta{tag}": F.when(valid, mu / v),
    }


def eb_priors(df: DataFrame, rate: str, denominator: str, group: str = "uf", reference_threshold: float = REFERENCE_THRESHOLD, min_reference: int = MIN_REFERENCE_AREAS) -> DataFrame:
    """Gamma prior per group, pooling all years: ``(group, n, mu, v, alpha, beta)``.

    ``alpha = mu^2 / v`` and ``beta = mu / v`` from the mean and sample
    variance of the chosen rates. Groups without a prior, and the null
    group, are left out.
    """
    stats = df.where(F.col(group).isNotNull()).groupBy(group).agg(*prior_columns(rate, denominator, reference_threshold))
    chosen = stats.select(group, *[c.alias(k) for k, c in prior_select(min_reference=min_reference).items()])
    return chosen.where(F.col("alpha").isNotNull()).select(
        group, F.col("n").cast("long"), "mu", "v", "alpha", "beta"
    )


def smoothed_rate(rate: str, numerator: str, denominator: str, alpha: Column, beta: Column, threshold: float = SMALL_AREA_THRESHOLD, multiplier: float | None = None) -> Column:
    """Posterior rate where the denominator is below ``threshold``, else the raw rate.

    Without ``multiplier`` the posterior ``(events + alpha) / (denominator +
    beta)`` is per unit while the prior was fitted to scaled rates, which
    pulls small areas toward zero; this is how the published index has been
    computed. With ``multiplier = m`` the units agree:
    ``m * (events + alpha) / (denominator + m * beta)``.
    The raw rate is kept for null events, a null or zero denominator, or no prior.
    """
    e, d, r = F.col(numerator).cast("double"), F.col(denominator).cast("double"), F.col(rate).cast("double")
    applies = e.isNotNull() & d.isNotNull() & (d > 0) & (d < threshold) & alpha.isNotNull() & beta.isNotNull()
    if multiplier is None:
        post = (e + alpha) / (d + beta)
    else:
        m = F.lit(float(multiplier))
        post = m * (e + alpha) / (d + m * beta)
    return F.when(applies, post).otherwise(r)


def eb_smooth(df: DataFrame, rate: str, numerator: str, denominator: str, group: str = "uf", output: str | None = None, threshold: float = SMALL_AREA_THRESHOLD, reference_threshold: float = REFERENCE_THRESHOLD, multiplier: float | None = None) -> DataFrame:
    """Add ``output`` (default ``<rate>_suavizado``) with the smoothed rate."""
    priors = eb_priors(df, rate, denominator, group, reference_threshold).select(group, "alpha", "beta")
    joined = df.join(priors, group, "left")
    out = output or f"{rate}_suavizado"
    return joined.withColumn(
        out, smoothed_rate(rate, numerator, denominator, F.col("alpha"), F.col("beta"), threshold, multiplier)
    ).drop("alpha", "beta")


def smooth_indicators(panel: DataFrame, specs: Iterable[tuple[str, str, str, float]] = SMOOTHED_INDICATORS, group: str = "uf", threshold: float = SMALL_AREA_THRESHOLD, reference_threshold: float = REFERENCE_THRESHOLD, consistent_units: bool = False, copy: Iterable[str] = (), keep: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Smooth several indicators with one prior aggregate and one join.

    ``specs`` lists ``(rate, numerator, denominator, multiplier)``. All priors
    are fitted in a single ``groupBy(group)``; indicators in ``copy`` get a
    ``_suavizado`` column equal to the raw value, as do specs whose
    numerator column is absent. ``keep``, when given, stores the small prior
    table and returns its stored copy, so later fits that read the smoothed
    panel do not refit the priors.
    """
    specs = [s for s in specs if s[0] in panel.columns]
    usable = [s for s in specs if s[1] in panel.columns and s[2] in panel.columns]
    aggs: list[Column] = []
    selects: list[Column] = []
    for i, (rate, num, den, _) in enumerate(usable):
        aggs += prior_columns(rate, den, reference_threshold, tag=f"_{i}")
        sel = prior_select(tag=f"_{i}")
        selects += [sel[f"alpha_{i}"].alias(f"alpha_{i}"), sel[f"beta_{i}"].alias(f"beta_{i}")]
    out = panel
    if usable:
        priors = panel.where(F.col(group).isNotNull()).groupBy(group).agg(*aggs).select(group, *selects)
        if keep is not None:
            priors = keep(priors, "priors")
        out = panel.join(priors, group, "left")
    cols = {}
    for i, (rate, num, den, mult) in enumerate(usable):
        cols[f"{rate}_suavizado"] = smoothed_rate(
            rate, num, den, F.col(f"alpha_{i}"), F.col(f"beta_{i}"), threshold, mult if consistent_units else None
        )
    for rate in [s[0] for s in specs if s not in usable] + [c for c in copy if c in panel.columns]:
        cols[f"{rate}_suavizado"] = F.col(rate)
    out = out.withColumns(cols)
    return out.drop(*[c for i in range(len(usable)) for c in (f"alpha_{i}", f"beta_{i}")])
