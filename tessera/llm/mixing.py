"""Mixing sources to target weights with a low-discrepancy schedule of equal-sized blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.store import keep

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
BLOCK_WORDS = 64
GRID = 1024
SLOTS_A_CHUNK = 1 << 16


def source_targets(sources: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Words to take from each ``(source, source_size)``: shares of all words by weight, within a limit.

    Sources weigh ``weights`` in turn, by code point with NULL last.  A target
    stops at ``max_repeats`` times its source's size and what is over goes to
    the others by weight, until none is above: all are then the smaller of
    their limit and one common level times their weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sources.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
    weighted = weighted.withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    # With the sources that fill up first in front, the level is the largest of what is left over weight left.
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    left = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(left)
    return (weighted.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
            .select("source", "source_size", "weight", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def _schedule(sources: DataFrame) -> DataFrame:
    """``(slot, source, draw)``: which source fills each slot, and how many slots it had before.

    Slot i takes the source whose part of [0, 1) holds the fractional part of
    i times the golden ratio, so every stretch of slots is close to the
    targets.  A source that is short of its draws by the end gets them last.
    """
    spark = sources.sparkSession
    slots = int(sources.agg(F.coalesce(F.sum(F.ceil("draws")), F.lit(0))).first()[0])
    upto = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = (sources.filter("draws > 0").withColumn("high", F.sum("draws").over(upto) / F.sum("draws").over(Window.partitionBy()))
             .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("high")), F.lit(0.0)))
             .withColumn("high", F.when(F.row_number().over(Window.orderBy(F.desc("high"))) == 1, 1.0).otherwise(F.col("high")))
             .select("source", "low", "high", F.explode(F.sequence(
                 F.floor(F.col("low") * GRID), F.least(F.floor(F.col("high") * GRID), F.lit(GRID - 1)))).alias("cell")))
    points = spark.range(slots).withColumn("point", F.col("id") * GOLDEN - F.floor(F.col("id") * GOLDEN))
    points = points.withColumn("cell", F.floor(F.col("point") * GRID))
    dealt = (points.join(parts, "cell").filter("point >= low and point < high")
             .select(F.col("id").alias("slot"), "source", F.floor(F.col("id") / SLOTS_A_CHUNK).alias("chunk")))
    earlier = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (dealt.groupBy("source", "chunk").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    here = F.row_number().over(Window.partitionBy("source", "chunk").orderBy("slot")) - 1
    ranked = (dealt.withColumn("here", here).alias("d")
              .join(chunks.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.chunk") == F.col("c.chunk")))
              .select("d.slot", "d.source", (F.col("c.before") + F.col("d.here")).alias("draw")))
    had = chunks.groupBy("source").agg(F.sum("n").alias("had"))
    short = (sources.alias("s").join(had.alias("h"), F.col("s.source").eqNullSafe(F.col("h.source")), "left")
             .select("s.source", F.coalesce("h.had", F.lit(0)).alias("had"), F.ceil("s.draws").alias("due"))
             .filter("had < due").select(F.lit(slots).cast("bigint").alias("slot"), "source",
                                         F.explode(F.sequence("had", F.col("due") - 1)).alias("draw")))
    return ranked.unionByName(short)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
                block_words: int = BLOCK_WORDS, doc_id: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """``(doc_id, size, source_size, target, taken, slots)``: how many of each document's words the mix takes, and when.

    A source's documents are shuffled by hash, laid end to end and cut into
    equal blocks of about ``block_words`` words.  The schedule draws a source's
    blocks in turn and starts over when they run out; the last draw is cut so
    that the source meets its target, and no document is taken more than
    ``max_repeats`` times.  ``slots`` are the places in the schedule at which a
    document's first drawn block comes up.  NULL is a source of its own, texts without words
    take nothing, and rows that share an id are one row each.  Every step is
    a function of the rows, so a re-run gives the same mix.
    """
    size = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("bigint")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), size.alias("size"),
                       F.xxhash64(F.lit("shuffle"), doc_id, text).alias("place"))
    rows = keep(rows.withColumn("bucket", F.pmod("place", F.lit(4096)).cast("int")), "mix-sizes")
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = keep(sources.withColumn("blocks", blocks).withColumn(
        "draws", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size") * F.col("blocks")).otherwise(0.0)), "mix-targets")

    # Where each document begins in its source: by bucket first, so that no source is laid out by one task.
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (rows.groupBy("source", "bucket").agg(F.sum("size").alias("n"))
               .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    inside = Window.partitionBy("source", "bucket").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (rows.withColumn("upto", F.sum("size").over(inside)).alias("r")
              .join(buckets.alias("b"), F.col("r.source").eqNullSafe(F.col("b.source")) & (F.col("r.bucket") == F.col("b.bucket")))
              .select("r.doc_id", "r.source", "r.size", "r.place", (F.col("b.before") + F.col("r.upto") - F.col("r.size")).alias("at"))
              .alias("p").join(sources.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source")))
              .select("p.*", "s.source_size", "s.target", "s.blocks", "s.draws"))

    # Blocks differ by one word at most: the first `longer` of them have `short` + 1 words.
    short, longer = F.floor(F.col("source_size") / F.col("blocks")), F.col("source_size") % F.col("blocks")

    def block_of(word: Column) -> Column:
        cut = longer * (short + 1)
        return F.when(word < cut, F.floor(word / (short + 1))).otherwise(longer + F.floor((word - cut) / short))

    pieces = (placed.filter("size > 0")
              .withColumn("block", F.explode(F.sequence(block_of(F.col("at")), block_of(F.col("at") + F.col("size") - 1))))
              .withColumn("begin", F.col("block") * short + F.least("block", longer))
              .withColumn("length", short + F.when(F.col("block") < longer, 1).otherwise(0)))
    drawn = (_schedule(sources).alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
             .filter("d.draw < s.draws")
             .select("d.source", "d.slot", (F.col("d.draw") % F.col("s.blocks")).alias("block"),
                     F.least(F.lit(1.0), F.col("s.draws") - F.col("d.draw")).alias("part"))
             .groupBy("source", "block").agg(F.count_if(F.col("part") >= 1).alias("whole"),
                                             F.sum(F.when(F.col("part") < 1, F.col("part")).otherwise(0.0)).alias("part"),
                                             F.array_sort(F.collect_list("slot")).alias("slots")))  # one for each repeat

    def overlap(words: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.col("at") + F.col("size"), F.col("begin") + words) - F.greatest("at", "begin"))

    taken = (pieces.alias("p").join(drawn.alias("d"), F.col("p.source").eqNullSafe(F.col("d.source")) & (F.col("p.block") == F.col("d.block")))
             .withColumn("taken", F.col("whole") * overlap(F.col("length")) + overlap(F.floor(F.col("length") * F.col("part"))))
             .groupBy("p.doc_id", "p.place").agg(F.sum("taken").cast("bigint").alias("taken"), F.count_distinct("p.at").alias("copies"),
                                                F.min_by("slots", "p.block").alias("slots")))
    return (placed.alias("p").join(taken.alias("t"), F.col("p.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("p.place") == F.col("t.place")), "left")
            .select("p.doc_id", "p.size", "p.source_size", "p.target",
                    F.coalesce(F.floor(F.col("t.taken") / F.col("t.copies")), F.lit(0)).cast("bigint").alias("taken"),
                    F.coalesce("t.slots", F.array().cast("array<bigint>")).alias("slots")))


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mix as documents: a row of ``docs`` for every time it is taken whole, and one for a part of it.

    Rows come in the order of the schedule, so that every long stretch has the
    sources in their target shares.  ``options`` are those of
    :func:`mix_sources`.  A part has the document's first words, joined by one
    space.  Rows that share an id and a text are taken alike.
    """
    mixed = mix_sources(docs, doc_id=doc_id, text=text, source=source, **options).filter("taken > 0")
    taken = keep(mixed.groupBy("doc_id", "size").agg(F.max(F.struct("taken", "slots")).alias("mix"))
                 .select("doc_id", "size", "mix.taken", "mix.slots"), "mix-taken")
    slots = (taken.agg(F.max(F.element_at("slots", -1))).first()[0] or 0) + 1
    row = F.col("row")
    size = F.regexp_count(row[text], F.lit(WORD)).cast("bigint")
    whole, rest = F.floor(F.col("taken") / F.col("size")), F.col("taken") % F.col("size")
    parts = F.concat(F.array_repeat("size", whole.cast("int")), F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<bigint>")))
    first_words = F.array_join(F.slice(F.regexp_extract_all(row[text], F.lit(WORD), F.lit(0)), F.lit(1), F.col("part").cast("int")), " ")
    # The rows travel as one column, so that their names clash with none of these.
    drawn = (docs.select(F.struct(*docs.columns).alias("row")).withColumn("words", size)
             .join(taken, row[doc_id].eqNullSafe(F.col("doc_id")) & (F.col("words") == F.col("size")))
             .select("row", "size", "slots", F.posexplode(parts).alias("copy", "part"))
             .withColumn("slot", F.coalesce(F.get("slots", F.col("copy")), F.element_at("slots", -1)))
             .withColumn("row", row.withField(text, F.when(F.col("part") < F.col("size"), first_words).otherwise(row[text]))))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (drawn.repartitionById(tasks, F.floor(F.col("slot") * tasks / slots).cast("int"))
            .sortWithinPartitions("slot", row[doc_id], "copy").select("row.*"))
