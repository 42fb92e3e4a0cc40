"""Assign documents to shards by descending a weighted hash tree.

The tree has three levels: regions, racks and shards.  At each level a document
draws one child with probability proportional to the child's weight: every
child runs an exponential clock seeded by the document's key and the child's
name, and the first clock to ring wins.  A clock depends on its own child only,
so changing a weight moves documents only into or out of the subtree that holds
it.  A shard added as a region of its own changes no existing weight, hence
takes documents only into itself.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeacon.llm.tables import number_rows, text_or_empty, unit_interval


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: where the shard stands and its relative capacity."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 5) -> list[Shard]:
    """``shards`` leaves of weight 1, filled rack by rack and region by region."""
    return [Shard(s // (racks_per_region * shards_per_rack), s // shards_per_rack, s)
            for s in range(shards)]


def with_new_region(tree: Iterable[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, which stands in a new rack of a new region."""
    tree = list(tree)
    return [*tree, Shard(max(t.region for t in tree) + 1, max(t.rack for t in tree) + 1,
                         max(t.shard for t in tree) + 1, weight)]


def _children(tree: Iterable[Shard], level: str) -> Column:
    """The children of one node as an array of (id, weight); a weight sums its leaves."""
    weights: dict[int, float] = {}
    for leaf in tree:
        child = getattr(leaf, level)
        weights[child] = weights.get(child, 0.0) + leaf.weight
    return F.array(*[F.struct(F.lit(c).alias("id"), F.lit(w).alias("weight"))
                     for c, w in sorted(weights.items()) if w > 0])


def _by_parent(tree: list[Shard], parent: str, level: str, drawn: Column) -> Column:
    nodes = sorted({getattr(leaf, parent) for leaf in tree if leaf.weight > 0})
    pairs = [x for node in nodes for x in (
        F.lit(node), _children([t for t in tree if getattr(t, parent) == node], level))]
    return F.element_at(F.create_map(*pairs), drawn)


def _draw(children: Column, key: Column, level: str) -> Column:
    def clock(child: Column) -> Column:
        u = unit_interval(F.xxhash64(key, F.lit(level), child["id"]))
        return F.struct((-F.log(u) / child["weight"]).alias("rings"), child["id"].alias("id"))

    return F.array_min(F.transform(children, clock))["id"]


def assign_shards(docs: DataFrame, tree: list[Shard], key: str = "doc_id",
                  text: str = "text", name: str = "shard") -> DataFrame:
    """``docs`` with the column ``name``: the shard each document descends to.

    The key and the tree alone decide, so repeated keys share a shard.  Documents
    without a key are spread by their text instead.  Nothing is shuffled.  A column
    of that name in the input is replaced.
    """
    mark = "__tree_"
    by = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(text))
    out = docs.withColumn(f"{mark}key", by)
    regions = _draw(_children(tree, "region"), F.col(f"{mark}key"), "region")
    out = out.withColumn(f"{mark}region", regions)
    racks = _by_parent(tree, "region", "rack", F.col(f"{mark}region"))
    out = out.withColumn(f"{mark}rack", _draw(racks, F.col(f"{mark}key"), "rack"))
    leaves = _by_parent(tree, "rack", "shard", F.col(f"{mark}rack"))
    out = out.withColumn(name, _draw(leaves, F.col(f"{mark}key"), "shard"))
    return out.drop(f"{mark}key", f"{mark}region", f"{mark}rack")


def shard_layout(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Where every document goes among ``shards`` shards, and with one shard more.

    ``size`` is the UTF-8 length of the text plus 16 bytes for its header, and
    ``slot`` the document's place in its shard.
    """
    tree = even_tree(shards)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    placed = assign_shards(assign_shards(docs, tree), with_new_region(tree), name="grown_shard")
    content = text_or_empty()
    narrow = placed.select(
        "doc_id", (F.octet_length(content) + 16).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "grown_shard")
    return number_rows(narrow, "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
