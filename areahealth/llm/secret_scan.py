r"""Find credentials in texts and tell live-looking ones from widely copied examples.

Each kind of credential is one pattern. Every candidate's value is hashed, and the hashes are
counted over the whole corpus by distinct repositories and owners: an example key from a manual
turns up with many owners or in many repositories, a leaked one in a few of its owner alone.

Everything runs as built-in column functions. Spans count code points, end exclusive. Null text
has no credentials; repeated rows give repeated rows; an owner or repository that is null counts
as one of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """A pattern, the group that holds the secret value, and the value's least length."""

    name: str
    pattern: str
    value_group: int
    least_chars: int


#: In the order in which spans that start together are listed.
BASE_KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 16),
    Kind("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Logins inside addresses, and signed web tokens.
MORE_KINDS = (
    Kind("login", r"://[^\s/:@]+:([^\s/:@]+)@", 1, 6),
    Kind("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
)


def candidates(docs: DataFrame, key: list[str], keep: list[str], kinds: tuple[Kind, ...], text_col: str = "text") -> DataFrame:
    """One row per credential: the key columns, kind, start, end and value hash.

    Java's expressions give matches but not their places, so a text is also split at the matches:
    a match starts after all pieces and matches before it. `key` must name a text; rows that share
    it count once.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(*key, *keep, text.alias("_text"))
    found = []
    for order, kind in enumerate(kinds):
        matches = F.regexp_extract_all("_text", F.lit(kind.pattern), F.lit(0))
        found.append(F.struct(F.lit(kind.name).alias("kind"), F.lit(order).alias("kind_order"), F.lit(kind.least_chars).alias("least"), matches.alias("matches")).alias("f"))
    rows = rows.select("*", F.explode(F.array(*found)).alias("f")).filter(F.size("f.matches") > 0)

    def of_kind(column):
        out = F.lit(None)
        for kind in kinds:
            out = F.when(F.col("f.kind") == kind.name, column(kind)).otherwise(out)
        return out

    rows = rows.select(
        *key, *keep, "f.*",
        of_kind(lambda kind: F.split("_text", kind.pattern, -1)).alias("pieces"),
        of_kind(lambda kind: F.regexp_extract_all("_text", F.lit(kind.pattern), F.lit(kind.value_group))).alias("values"),
    )
    one = F.explode(F.transform("matches", lambda m, i: F.struct(
        i.alias("i"), F.char_length(F.get("pieces", i)).alias("gap"), F.char_length(m).alias("length"), F.get("values", i).alias("value"))))
    rows = rows.select(*key, *keep, "kind", "kind_order", "least", one.alias("m")).dropDuplicates([*key, "kind", "m"])
    upto = Window.partitionBy(*key, "kind").orderBy("m.i")
    return (
        rows.withColumn("end", F.sum(F.col("m.gap") + F.col("m.length")).over(upto))
        .filter(F.char_length("m.value") >= F.col("least"))
        .select(*key, *keep, "kind", "kind_order", (F.col("end") - F.col("m.length")).alias("start"), "end", F.xxhash64("m.value").alias("value_hash"))
    )


def ownership(found: DataFrame, repository: str, owner: str) -> DataFrame:
    """For each value hash, how many distinct repositories and owners hold it.

    Distinct triples are counted in three steps that all combine before they shuffle, so a value
    that a third of the corpus repeats loads no single task.
    """
    return (
        found.groupBy("value_hash", owner, repository).agg(F.lit(1).alias("one"))
        .groupBy("value_hash", owner).agg(F.count("*").alias("n"))
        .groupBy("value_hash").agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners"))
    )


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", max_owners: int = 3, max_repositories: int = 10, kinds: tuple[Kind, ...] = BASE_KINDS + MORE_KINDS) -> DataFrame:
    """The credentials of every document.

    Returns one row per input row: the id, `found` (structs of start, kind_order, kind, end, live,
    n_repositories and n_owners; by start, then kind), empty for a clean text. The counts say how
    many repositories and owners hold the credential's value; each document is a repository here. A
    credential is live if at most `max_owners` owners and `max_repositories` repositories hold it.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(f"`{text_col}`").alias("text_hash"), F.col(f"`{owner_col}`").alias("owner"), F.col(f"`{text_col}`").alias("text"))
    found = candidates(rows, ["id", "text_hash", "owner"], [], kinds)
    live = (F.col("n_owners") <= max_owners) & (F.col("n_repositories") <= max_repositories)
    live = found.join(ownership(found, "id", "owner"), "value_hash").select(
        "id", "text_hash", "owner", F.struct("start", "kind_order", "kind", "end", live.alias("live"), "n_repositories", "n_owners").alias("span"))
    spans = live.groupBy("id", "text_hash", "owner").agg(F.array_sort(F.collect_list("span")).alias("found"))
    a, b = rows.select("id", "text_hash", "owner").alias("a"), spans.alias("b")
    same = F.col("a.id").eqNullSafe(F.col("b.id")) & (F.col("a.text_hash") == F.col("b.text_hash")) & F.col("a.owner").eqNullSafe(F.col("b.owner"))
    none = F.array().cast(spans.schema["found"].dataType)
    return a.join(b, same, "left").select(F.col("a.id").alias(id_col), F.coalesce("b.found", none).alias("found"))
