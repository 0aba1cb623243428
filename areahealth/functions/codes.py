"""Column expressions for registry codes and scores.

Every function takes and returns a ``pyspark.sql.Column`` so it stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from areahealth.functions.catalog import REGION_OF_STATE, STATE_OF_PREFIX


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def area_code(c: Column | str) -> Column:
    """First six characters of an area code, untrimmed; null stays null.

    Registries deliver six-digit codes, sometimes with a seventh check digit.
    """
    return F.substring(_col(c).cast("string"), 1, 6)


def icd_category(c: Column | str) -> Column:
    """Upper-cased first three characters of an ICD-10 code (``i219`` -> ``I21``).

    No trimming: a leading space stays and stops later prefix matches.
    """
    return F.upper(F.substring(_col(c), 1, 3))


def lenient_number(c: Column | str) -> Column:
    """Text read as a double; bad text, NaN and infinities become null."""
    x = _col(c).try_cast("double")
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(x)


def truncated_long(c: Column | str) -> Column:
    """Text read as a decimal and truncated toward zero (``12.7`` -> 12); bad text is null."""
    return lenient_number(c).cast("long")


def decode_age(c: Column | str) -> Column:
    """Three-digit age code to years.

    The first digit is the unit: codes below 400 (minutes, hours, days,
    months) are 0 years, 400-499 are ``x - 400`` years and 500 and above are
    ``100 + (x - 500)``; so ``999`` decodes to 599. Unparsable gives null.
    """
    x = lenient_number(c)
    # 400-499 and 500+ share one formula: 100 + (x - 500) == x - 400.
    return F.when(x < 400, F.lit(0.0)).otherwise(x - 400)


def safe_rate(numerator: Column | str, denominator: Column | str, scale: float = 1.0) -> Column:
    """``numerator / denominator * scale``; a zero or null denominator gives null.

    Divides first and multiplies second so the result matches the usual
    floating-point order of a per-unit rate scaled afterwards.
    """
    ratio = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    return ratio if scale == 1.0 else ratio * F.lit(float(scale))


def clip_range(c: Column | str, lo: float, hi: float) -> Column:
    """Clamp to ``[lo, hi]`` keeping nulls (``greatest``/``least`` would turn null into a bound)."""
    x = _col(c)
    return F.when(x < lo, F.lit(float(lo))).when(x > hi, F.lit(float(hi))).otherwise(x)


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, ties to even on the scaled value (2.675 -> 2.68).

    ``rint(x * 10^d) / 10^d`` reproduces NumPy's rounding of scores, which
    ``round``/``bround`` on doubles do not. NaN becomes null.
    """
    scale = float(10**digits)
    x = _col(c).cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(F.rint(x * scale) / scale)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_map(mapping: dict[str, str]) -> Column:
    """A map literal built as one SQL expression (one call to the JVM, not one per entry)."""
    return F.expr("map(" + ", ".join(f"{_sql_text(k)}, {_sql_text(v)}" for k, v in mapping.items()) + ")")


def in_list(name: str, values) -> Column:
    """``name IN (values)`` for a named column, sent as one SQL expression.

    Catalyst turns a long literal ``IN`` list into a hash-set lookup
    (``InSet``); building it from text costs one call instead of one per value.
    """
    return F.expr(f"`{name}` IN (" + ", ".join(_sql_text(v) for v in values) + ")")


def state_of_code(code: Column | str, unknown: str | None = None) -> Column:
    """Two-letter state from the first two digits of an area code."""
    uf = F.try_element_at(literal_map(STATE_OF_PREFIX), F.substring(_col(code), 1, 2))
    return uf if unknown is None else F.coalesce(uf, F.lit(unknown))


def region_of_state(uf: Column | str, unknown: str | None = None) -> Column:
    """Macro-region name of a two-letter state."""
    reg = F.try_element_at(literal_map(REGION_OF_STATE), _col(uf))
    return reg if unknown is None else F.coalesce(reg, F.lit(unknown))


def score_band(c: Column | str) -> Column:
    """Fixed-width band of a 0-100 score: ``min(5, floor(score / 20) + 1)``; null stays null."""
    x = _col(c)
    return F.when(x.isNotNull(), F.least(F.lit(5), (F.floor(x / 20) + 1).cast("int"))).cast("int")


QUINTILE_LABELS = ["Muito Baixa", "Baixa", "Moderada", "Alta", "Muito Alta"]


def quintile_label(q: Column | str) -> Column:
    """Label of a quintile class 1-5; anything else is ``N/D``."""
    m = F.create_map(*[x for i, name in enumerate(QUINTILE_LABELS, 1) for x in (F.lit(i), F.lit(name))])
    return F.coalesce(F.try_element_at(m, _col(q).cast("int")), F.lit("N/D"))


def cluster_label(cluster: Column | str) -> Column:
    """Display name of a zero-based cluster: ``Tipologia <cluster + 1>``."""
    return F.concat(F.lit("Tipologia "), (_col(cluster).cast("int") + 1).cast("string"))


def gauge_value(c: Column | str) -> Column:
    """A 0-1 value shown as 1-99: ``floor(100 * v + 0.5)`` clamped to 1-99."""
    g = F.floor(_col(c) * 100 + 0.5)
    return F.when(g < 1, F.lit(1)).when(g > 99, F.lit(99)).otherwise(g).cast("int")


def gauge_band(gauge: Column | str) -> Column:
    """Five-level band of a gauge value, cut at 20, 40, 60 and 80 inclusive."""
    g = _col(gauge)
    return (
        F.when(g.isNull(), F.lit(None).cast("int"))
        .when(g <= 20, F.lit(1))
        .when(g <= 40, F.lit(2))
        .when(g <= 60, F.lit(3))
        .when(g <= 80, F.lit(4))
        .otherwise(F.lit(5))
    )
