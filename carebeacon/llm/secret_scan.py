r"""Find credentials in documents, including those that only their surroundings give away.

Assignments (``password = ...``), cloud access ids and long hex strings are reported
wherever they stand.  Other parts of a login are too common to report alone: a bare
40-character token, a user name, an address.  They are joined with the other parts of the
same text by distance: a token counts if a user name or access id stands within the
scope, a user name if a secret does, an address if both do.

The join compares bins of text, each with the first and last part of every role, so a text
full of credentials doesn't pair each of them with all others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeacon.llm.tables import text_key, text_or_empty, written

SCOPE = 300


@dataclass(frozen=True)
class Kind:
    """What a pattern finds. Matches whose ``group`` is shorter than ``least`` are dropped
    after matching. ``needs`` are the roles that must stand nearby; none for sure finds."""

    name: str
    role: str
    pattern: str
    group: int = 0
    least: int = 0
    needs: tuple[str, ...] = ()


KINDS = (
    Kind("assign", "secret",
         r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6),
    Kind("access", "identity", r"AKIA[A-Z0-9]+", least=20),
    Kind("hex", "secret", r"[0-9a-f]+", least=24),
    Kind("secret", "secret", r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
         needs=("identity",)),
    Kind("user", "identity",
         r"""(?i:user_?name|user_?id|login|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
         needs=("secret",)),
    Kind("endpoint", "endpoint", r"https?://[A-Za-z0-9._~:/?#@!$&*+,;=%-]{4,}",
         needs=("identity", "secret")),
)

SPAN = "struct<kind:int,start:int,end:int>"


def located(text: Column, kind: Kind, number: int) -> Column:
    """The matches of one kind as (kind, start, end): leftmost, not overlapping, in code points."""
    # A run of hex digits or capitals is shorter than required as a whole or not at all.
    quick = {"hex": r"[0-9a-f]{24}", "access": r"AKIA[A-Z0-9]{16}"}.get(kind.name, kind.pattern)
    split = F.lit(rf"(?s)(.*?)(?:({kind.pattern})|\z)")
    value = 2 + kind.group
    parts = F.arrays_zip(
        F.transform(F.regexp_extract_all(text, split, F.lit(1)), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, split, F.lit(2)), F.length).alias("match"),
        F.transform(F.regexp_extract_all(text, split, F.lit(value)), F.length).alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + part["match"]
        span = F.struct(F.lit(number).alias("kind"), start.alias("start"), end.alias("end"))
        real = (part["match"] > 0) & (part["value"] >= kind.least)
        return F.struct(end.alias("at"), F.when(real, F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(quick), F.aggregate(parts, start, add)["found"]).otherwise(none)


def linked(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The uncertain ``parts``, rows of (node, kind, start, end), whose counterparts are near."""
    number = F.col("kind") + 1
    role = F.element_at(F.array(*[F.lit(k.role) for k in KINDS]), number)
    needs = F.element_at(F.array(*[F.array(*map(F.lit, k.needs)).cast("array<string>")
                                   for k in KINDS]), number)
    block = F.floor(F.col("start") / scope)
    spots = parts.groupBy("node", block.alias("block"), role.alias("role")).agg(
        F.min("start").alias("first"), F.max("start").alias("last"))
    unsure = parts.withColumn("needs", needs).where(F.size("needs") > 0).withColumn(
        "block", F.explode(F.array(block - 1, block, block + 1)))
    near = unsure.join(spots, ["node", "block"]).where(
        F.array_contains("needs", F.col("role"))
        & ((F.abs(F.col("first") - F.col("start")) <= scope)
           | (F.abs(F.col("last") - F.col("start")) <= scope)
           | (F.col("first") < F.col("start")) & (F.col("last") > F.col("start"))))
    return near.groupBy("node", "kind", "start", "end", "needs").agg(
        F.count_distinct("role").alias("met")).where("met = size(needs)").select(
        "node", "kind", "start", "end")


def find_secrets(docs: DataFrame, text: str = "text", scope: int = SCOPE) -> DataFrame:
    """``docs`` without ``text`` but with ``sure`` and ``spans``, arrays of (kind, start, end).

    ``sure`` are the finds that need no context, ``spans`` all of them; both are sorted by
    start, then kind, a position in ``KINDS``.  Null and empty texts have none.
    """
    content = text_or_empty(text)
    own = [c for c in docs.columns if c not in (text, "sure", "spans")]
    found = written(docs.select(
        F.struct(*own).alias("own"), text_key(text).alias("node"),
        *[located(content, k, i).alias(k.name) for i, k in enumerate(KINDS)]), "secrets")
    every = F.flatten(F.array(*[k.name for k in KINDS]))
    parts = found.where(F.size(every) > 1).select("node", F.explode(every).alias("p")).select(
        "node", "p.*").distinct()
    more = linked(parts, scope).groupBy("node").agg(
        F.collect_list(F.struct("kind", "start", "end")).alias("more"))

    def ordered(spans: Column) -> Column:
        key = F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))
        return F.transform(F.array_sort(key), lambda s: F.struct(s["kind"], s["start"], s["end"]))

    sure = F.flatten(F.array(*[k.name for k in KINDS if not k.needs]))
    linked_spans = F.coalesce(F.col("more"), F.array().cast(f"array<{SPAN}>"))
    return found.join(more, "node", "left").select(
        "own.*", ordered(sure).alias("sure"), ordered(F.concat(sure, linked_spans)).alias("spans"))


def rendered(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number and places of the credentials in it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")

    def count(number: int) -> Column:
        return F.size(F.filter("sure", lambda s: s["kind"] == number)).cast("long")

    return find_secrets(docs).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(rendered(F.col("sure")), 256).alias("base_sha256"),
        rendered(F.col("spans")).alias("spans"))
