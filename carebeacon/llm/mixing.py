"""Mix the sources of a corpus to target weights, spread evenly over output shards.

Each source's documents are put in a random but repeatable order and cut into
blocks.  A source whose target exceeds its size is taken whole once, then the
rest of the target is drawn from the start of its order, to the word.  How many of
a source's blocks each output shard receives comes from a splitting tree: the
shards are halved again and again, and at every node the left half draws its exact
number of blocks from all sources without replacement (a multivariate
hypergeometric draw).  Shards then own disjoint runs of a source's blocks, and the mixed
corpus holds them one after another, each shuffled on its own by ``position``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebeacon.llm.tables import text_or_empty, unit_interval, written
from carebeacon.operators.lookups import bounded_broadcast

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2


def word_count(text: str = "text") -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target``, the words to take of each source, to rows of (source, source_size).

    Sources in code point order (null last) get the weights in turn.  All targets add
    up to ``share`` times the corpus.  None exceeds ``most`` times its source: what is
    cut off goes to the other sources by weight.  Sources are filled in order of how
    soon they reach that limit, which settles all of them in one pass.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (turn % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("turn", turn).withColumn("weight", weight).withColumn(
        "limit", F.col("source_size") * float(most))
    before = (Window.orderBy(F.col("limit") / F.col("weight"), "turn")
              .rowsBetween(Window.unboundedPreceding, -1))

    def earlier(c: str) -> Column:
        return F.coalesce(F.sum(c).over(before), F.lit(0.0))

    budget = share * F.sum("source_size").over(everything)
    level = (budget - earlier("limit")) / (F.sum("weight").over(everything) - earlier("weight"))
    rows = rows.withColumn("full", F.col("limit") / F.col("weight") <= level)

    def of_full(c: str) -> Column:
        return F.sum(F.when(F.col("full"), F.col(c)).otherwise(0.0)).over(everything)

    rest = (budget - of_full("limit")) / (F.sum("weight").over(everything) - of_full("weight"))
    return rows.withColumn("target", F.when(F.col("full"), F.col("limit"))
                           .otherwise(rest * F.col("weight"))).drop("limit", "full", "weight")


def split_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """Deal each source's blocks, rows of (turn, blocks), to ``shards`` near-equal shards.

    Returns (turn, ends): ``ends[k]`` is how many of the source's blocks go to the shards
    up to ``k``.  The tree holds counts per source, never blocks or documents.
    """
    def draw(node: Column, room: Column, counts: Column) -> Column:
        """How many blocks of each source the left child gets out of ``room``."""
        def one_source(state: Column, c: Column) -> Column:
            def one_block(s: Column, i: Column) -> Column:
                u = unit_interval(F.xxhash64(node, c["turn"], i))
                hit = F.when(u * s["total"] < s["room"], F.lit(1)).otherwise(F.lit(0)).cast("long")
                return F.struct((s["got"] + hit).alias("got"), (s["total"] - 1).alias("total"),
                                (s["room"] - hit).alias("room"))

            begin = F.struct(F.lit(0).cast("long").alias("got"), state["total"].alias("total"),
                             state["room"].alias("room"))
            blocks = F.when(c["blocks"] > 0, F.sequence(F.lit(1).cast("long"), c["blocks"])) \
                .otherwise(F.array().cast("array<bigint>"))
            drawn = F.array(F.aggregate(blocks, begin, one_block))
            return F.transform(drawn, lambda s: F.struct(
                F.concat(state["left"], F.array(s["got"])).alias("left"),
                s["total"].alias("total"), s["room"].alias("room")))[0]

        total = F.aggregate(counts, F.lit(0).cast("long"), lambda n, c: n + c["blocks"])
        return F.aggregate(counts, F.struct(F.array().cast("array<bigint>").alias("left"),
                                            total.alias("total"), room.alias("room")),
                           one_source)["left"]

    nodes = quotas.agg(F.array_sort(F.collect_list(F.struct("turn", "blocks"))).alias("counts")) \
        .select(F.lit(0).alias("first"), F.lit(shards).alias("width"), "counts")
    width = shards
    while width > 1:
        half = F.ceil(F.col("width") / 2).cast("int")
        total = F.aggregate("counts", F.lit(0).cast("long"), lambda n, c: n + c["blocks"])
        room = F.round(total * half / F.col("width")).cast("long")
        left = draw(F.concat_ws(":", "first", "width"), room, F.col("counts"))
        nodes = nodes.withColumn("left", left)

        def child(first: Column, size: Column, blocks) -> Column:
            counts = F.zip_with("counts", "left", lambda c, n: F.struct(
                c["turn"].alias("turn"), blocks(c["blocks"], n).alias("blocks")))
            return F.struct(first.alias("first"), size.alias("width"), counts.alias("counts"))

        children = F.array(
            child(F.col("first"), half, lambda all_, n: n),
            child(F.col("first") + half, F.col("width") - half, lambda all_, n: all_ - n))
        nodes = nodes.select(F.explode(children).alias("c")).select("c.*").where("width > 0")
        width = -(-width // 2)
    dealt = nodes.select(F.col("first").alias("shard"), F.explode("counts").alias("c")).select(
        "c.turn", "shard", F.sum("c.blocks").over(
            Window.partitionBy("c.turn").orderBy("shard")).alias("end"))
    return dealt.groupBy("turn").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("shard", "end"))), lambda x: x["end"]).alias("ends"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
             most: int = MOST_REPEATS, shards: int = 16, blocks_per_shard: int = 64,
             key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` (replaced if present).

    ``copies`` lists each time the mix takes the document: the words taken, the output
    shard and the position to sort by within the shard.  It is empty for a document the
    mix leaves out.  At most one document of a source is taken in part.  Null sources are
    a source of their own; null and empty texts have size 0.
    """
    place = unit_interval(F.xxhash64(key, text))
    narrow = written(docs.select(F.col(source).alias("source"), place.alias("place"),
                                 word_count(text).alias("size")), "mix-sizes")
    sources = source_targets(narrow.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, most)
    block_words = F.sum("target").over(Window.partitionBy()) / float(shards * blocks_per_shard)
    wanted = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0,
                   F.least(F.floor(wanted / F.col("source_size")), F.lit(most))).otherwise(0)
    sources = written(
        sources.withColumn("whole", whole.cast("int"))
        .withColumn("rest", wanted - F.col("whole") * F.col("source_size"))
        .withColumn("blocks", F.greatest(F.ceil(F.col("source_size") / F.greatest(
            block_words, F.lit(1.0))), F.lit(1)).cast("long")), "mix-sources")

    def before(*order: str) -> Column:
        rows = Window.partitionBy("turn").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("words").over(rows), F.lit(0))

    def last_taken(rows: DataFrame, order: str, room: str) -> DataFrame:
        """The row in which a source's running count of words passes ``room``."""
        rows = rows.withColumn("start", before(order))
        return rows.where((F.col("start") <= F.col(room))
                          & (F.col("start") + F.col("words") > F.col(room)))

    small = bounded_broadcast(sources.select(
        F.col("source").alias("__source"), "turn", "blocks", "rest"))
    placed = narrow.join(small, narrow["source"].eqNullSafe(small["__source"])).where(
        "rest > 0").withColumn("block", F.floor(F.col("place") * F.col("blocks")))
    edge = last_taken(placed.groupBy("turn", "block", "rest").agg(F.sum("size").alias("words")),
                      "block", "rest").select(
        F.col("turn").alias("__turn"), F.col("block").alias("__block"),
        (F.col("rest") - F.col("start")).alias("room"))
    inside = placed.join(bounded_broadcast(edge), (F.col("turn") == F.col("__turn"))
                         & (F.col("block") == F.col("__block")))
    cut = last_taken(inside.groupBy("turn", "place", "room").agg(
        F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")), "place", "room").select(
        "turn", F.col("place").alias("cut"),
        F.floor((F.col("room") - F.col("start")) / F.col("n")).alias("part"))
    sources = sources.join(cut, "turn", "left").withColumn("cut", F.coalesce("cut", F.lit(0.0)))
    taken = F.col("whole") * F.col("blocks") + F.when(
        F.col("cut") > 0, F.floor(F.col("cut") * F.col("blocks")) + 1).otherwise(0)
    ends = split_quotas(sources.select("turn", taken.cast("long").alias("blocks")), shards)
    plan = written(sources.join(ends, "turn"), "mix-plan").select(
        F.struct("source", "source_size", "target", "whole", "blocks", "cut",
                 F.coalesce("part", F.lit(0)).alias("part"), "ends").alias("__mix"))

    mix, at = F.col("__mix"), F.col("__place")
    sized = docs.withColumns({"size": word_count(text), "__place": place})

    def copy(n: Column) -> Column:
        words = (F.when((n < mix["whole"]) | (at < mix["cut"]), F.col("size"))
                 .when(at == mix["cut"], mix["part"]))
        block = n * mix["blocks"] + F.floor(at * mix["blocks"])
        shard = F.size(F.filter(mix["ends"], lambda end: end <= block))
        return F.struct(words.cast("long").alias("words"), shard.alias("shard"),
                        F.xxhash64(at, n, F.lit("position")).alias("position"))

    copies = F.filter(F.transform(F.sequence(F.lit(0), mix["whole"]), copy),
                      lambda c: (c["words"] > 0) | (F.col("size") == 0) & c["words"].isNotNull())
    joined = sized.join(bounded_broadcast(plan), F.col(source).eqNullSafe(F.col("__mix.source")))
    return joined.withColumns({"source_size": mix["source_size"], "target": mix["target"],
                               "copies": copies}).drop("__mix", "__place")


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the start of its word number ``n``, counted from 0."""
    lead = F.when(text.rlike(f"^{SPACE}"), 1).otherwise(0)
    rest = F.element_at(F.split(text, SPACE, (n + lead + 1).cast("int")), -1)
    return F.left(text, F.length(text) - F.length(rest))


def in_shard_order(taken: DataFrame, shards: int) -> DataFrame:
    """Put rows with a ``copy`` in order of shard and position.

    A shard fills partitions of its own, several if the session has more than shards.
    Positions are evenly spread, so equal ranges of them have about equally many rows.
    """
    parts = max(int(taken.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards, 1)
    part = F.floor((F.col("copy.position") / F.lit(2.0 ** 64) + 0.5) * parts)
    place = F.col("copy.shard") * parts + F.least(part, F.lit(parts - 1))
    return taken.repartitionById(shards * parts, place.cast("int")).sortWithinPartitions("copy.position")


def mix_documents(docs: DataFrame, whole: bool = False, text: str = "text", shards: int = 16,
                  **options) -> DataFrame:
    """The mixed corpus, shard by shard: the rows of ``docs``, each as often as the mix takes it.

    A document taken in part has its text cut after the last word taken; with ``whole`` it
    stays complete if at least half of it is taken and is left out otherwise.
    """
    planned = plan_mix(docs.withColumn("__own", F.struct(*docs.columns)), text=text, shards=shards,
                       **options)
    taken = planned.select("__own", "size", F.explode("copies").alias("copy"))
    words = F.col("copy.words")
    if whole:
        return in_shard_order(taken.where(2 * words >= F.col("size")), shards).select("__own.*")
    own = F.col("__own")
    cut = F.when(words < F.col("size"), first_words(own[text], words)).otherwise(own[text])
    return in_shard_order(taken, shards).select(
        *[cut.alias(c) if c == text else own[c].alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mixed corpus takes, next to its source's target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda n, c: n + c["words"])
    return plan_mix(docs).select("doc_id", "size", "source_size", "target", taken.alias("taken"))
