"""Quality rules as a bitmask ledger.

`ledger` evaluates every rule once for each document and stores the measurements with one
`failed_rules` bit per failed rule. Policies are versioned sets of rules; they are applied to
the stored bits, so trying another policy or asking what one rule costs reads no text again.

Everything runs as built-in column functions. Rows are independent: null text counts as
empty, repeated rows give repeated rows, other columns are kept unless they carry the name of
a measurement, which replaces them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
WORD_BREAK = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"

#: Each rule is true for a document that fails it. A rule's place is its bit; append only.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "shouting": "2 * n_capitals > word_chars",
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules; a document is kept if it fails none of them."""

    version: str
    rules: tuple[str, ...]

    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE_POLICY = Policy("base", ("too_few_words", "repeated_phrases"))
STANDARD_POLICY = Policy("2024-1", tuple(RULES))


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Measure every document once and store which rules it fails.

    Adds n_words, word_chars, n_symbols, n_capitals, n_lines, n_dup_lines, n_repeat_words (words
    inside three-word runs that occur twice or more in the text) and the `failed_rules` bits, and
    drops the text.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in MEASURES and c != text_col]
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(*kept, text.alias("_text")).select("*", F.array_remove(F.split("_text", WORD_BREAK), "").alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    rows = rows.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        lines.alias("_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    rows = rows.withColumns({
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        # each three-word run as (hash, place), so that equal runs become neighbours
        "_runs": F.sort_array(F.transform(
            F.slice("_hashes", 1, F.greatest(F.size("_hashes") - 2, F.lit(0))),
            lambda h, i: F.struct(F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2)).alias("h"), i.alias("i")),
        )),
    }).drop("_lines", "_hashes")
    equal = lambda run, other: F.coalesce(run["h"] == other["h"], F.lit(False))
    repeated = F.filter("_runs", lambda run, k: equal(run, F.get("_runs", k - 1)) | equal(run, F.get("_runs", k + 1)))
    rows = rows.withColumn("_places", F.sort_array(F.transform(repeated, lambda run: run["i"]))).drop("_runs")
    # a run covers three words, less those that the run before it has covered
    covered = F.transform("_places", lambda p, k: F.least(F.lit(3), F.coalesce(p - F.get("_places", k - 1), F.lit(3))))
    rows = rows.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)).drop("_places")
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return rows.withColumn("failed_rules", failed)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words", "failed_rules")


def passes(policy: Policy) -> Column:
    """Whether a document of the ledger is kept under the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask()).cast("long")) == 0


def ablation(ledger_rows: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy costs: documents that fail it, and that fail it alone.

    One row per rule with `n_failed`, `n_only` (documents that would return without the rule) and
    `n_documents`. The ledger is reduced to one count for each pattern of bits first, which are at
    most 2 to the number of rules.
    """
    patterns = ledger_rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy.mask()).cast("long")).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(Policy("", (rule,)).mask()).cast("long").alias("bit")) for rule in policy.rules]))
    return (
        patterns.select("bits", "n", rules.alias("r"))
        .groupBy(F.lit(policy.version).alias("policy"), F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"),
            F.sum("n").alias("n_documents"),
        )
    )
