"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a row of slots, each holding one block of words. Slot i falls on the
point frac(i * golden ratio) of the line 0..1, on which every source owns a
stretch as long as its share. So each source comes up evenly all along the mix,
and its number of slots stays close to its share. A source's slots take the
blocks of its own shuffled stream in order, and start over when it runs out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceboard.llm.storage import Workspace

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
MOST_REPEATS = 3
BLOCK_WORDS = 4096
BUCKETS = 1024
SLOTS_PER_PART = 1 << 16
LINE_CELLS = 1024


def document_sizes(docs: DataFrame) -> DataFrame:
    """``row, doc_id, source, size``: words of each whole text, 0 for null."""
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source: ``source, source_key, source_size, target``.

    Sources in code-point order, null last, weigh 1, 2, 3, repeating, and share
    the words of all sources. A target stops at three times its source's size;
    the excess goes to the other sources by weight. With sources ordered by
    capacity per weight, those before the first that needs no cap are the capped
    ones, so running sums give the result at once. One row per source is sorted
    in one task; documents are not.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    weighted = per_source.select(
        "source", "source_size",
        ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1).alias("weight"),
        F.sum("source_size").over(everything).cast("double").alias("total"),
        (F.col("source_size") * MOST_REPEATS).cast("double").alias("most"),
    )
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    levels = weighted.select(
        "*",
        F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("spent"),
        F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("left"),
    ).withColumn("level", (F.col("total") - F.col("spent")) / F.col("left"))
    free = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)
    return levels.select(
        "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"), "source_size",
        F.least("most", F.coalesce(free["level"] * F.col("weight"), F.col("most"))).alias("target"),
    )


def mix_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Slots of the mix: ``source_key, turn, slot, first, last``.

    A slot takes the words from ``first`` up to ``last`` of its source's stream;
    ``turn`` numbers the slots of one source. Turns beyond a source's target are
    left out. Turns that its stretch of the line did not bring, a few at most,
    close the mix, so every source meets its target to the word.
    """
    order = Window.orderBy("source_key")
    shares = targets.where("target > 0").select(
        "source_key", F.round("target").cast("long").alias("words"),
        (F.sum("target").over(order) / F.sum("target").over(Window.partitionBy())).alias("upto"),
    ).withColumn("above", F.coalesce(F.lag("upto").over(order), F.lit(0.0)))
    # Each stretch is listed in every cell of the line that it touches, so that slots find it by an equi-join.
    cells = shares.select("*", F.explode(F.sequence(
        F.floor(F.col("above") * LINE_CELLS), F.least(F.floor(F.col("upto") * LINE_CELLS), F.lit(LINE_CELLS - 1)))).alias("cell"))

    needed = targets.agg(F.coalesce(F.sum(F.ceil(F.col("target") / block_words)), F.lit(0)).cast("long").alias("slots"))
    parts = needed.select("slots", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("slots") / SLOTS_PER_PART))).alias("part"))
    slots = parts.repartition("part").select("part", F.explode(F.sequence(
        F.col("part") * SLOTS_PER_PART, F.least("slots", (F.col("part") + 1) * SLOTS_PER_PART - 1))).alias("slot"))
    slots = slots.withColumn("point", F.pmod((F.col("slot") + 1) * F.lit(GOLDEN), F.lit(1.0)))
    slots = slots.withColumn("cell", F.floor(F.col("point") * LINE_CELLS))
    owned = slots.join(cells, "cell").where("point >= above and point < upto").select("part", "slot", "source_key", "words")

    # Ranks within a source: slots of earlier parts, then the rank within the part.
    earlier = Window.partitionBy("source_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = owned.groupBy("source_key", "part").agg(F.count("*").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    within = Window.partitionBy("source_key", "part").orderBy("slot")
    ranked = owned.withColumn("rank", F.row_number().over(within)).join(counts, ["source_key", "part"]).select(
        "source_key", (F.col("before") + F.col("rank") - 1).alias("turn"), "slot", "words")
    reached = counts.groupBy("source_key").agg(F.sum("n").alias("turns"))
    last_turn = F.ceil(F.col("words") / block_words) - 1
    closing = shares.join(reached, "source_key", "left").withColumn("turns", F.coalesce("turns", F.lit(0))).where(
        F.col("turns") <= last_turn).select(
        "source_key", F.explode(F.sequence(F.col("turns"), last_turn)).alias("turn"), F.lit(None).cast("long").alias("slot"), "words")
    return ranked.where(F.col("turn") <= last_turn).unionByName(closing).select(
        "source_key", "turn", "slot", (F.col("turn") * block_words).alias("first"),
        F.least("words", (F.col("turn") + 1) * block_words).alias("last"))


def shuffled_streams(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Each document's place in its source's shuffled stream of words (``start``).

    Documents are ordered by a hash. Running sums over hash buckets, then inside
    each bucket, keep a source with most of the rows out of a single task.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    placed = sizes.select("*", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"), order.alias("order"))
    placed = placed.withColumn("bucket", F.pmod("order", F.lit(BUCKETS)))
    earlier = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = placed.groupBy("source_key", "bucket").agg(F.sum("size").alias("words")).withColumn(
        "before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words")
    buckets = buckets.join(targets.select("source_key", "source_size", "target"), "source_key")
    within = Window.partitionBy("source_key", "bucket").orderBy("order", "doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(buckets, ["source_key", "bucket"]).select(
        "row", "doc_id", "source_key", "size", "source_size", "target", (F.col("before") + F.col("inside")).alias("start"))


def mix_sources(docs: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words of each document the mix takes.

    Takes ``doc_id, source, text``; returns one row per input row with ``doc_id,
    size, source_size, target, taken``. ``taken`` counts repeats and is at most
    three times ``size``. Documents without words take 0. The same rows and seed
    give the same mix. Repeated rows count as documents of their own; an empty
    table gives an empty result.
    """
    space = Workspace(docs.sparkSession)
    sizes = space.save(document_sizes(docs), "sizes")
    targets = space.save(source_targets(sizes), "targets")
    schedule = mix_schedule(targets, block_words)
    stream = shuffled_streams(sizes, targets, seed)
    # A document stands in the stream once per round through its source, and in every block that it touches.
    begin = F.col("start") + F.col("round") * F.col("source_size")
    rounds = stream.select("*", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))).alias("round")).withColumn("begin", begin)
    rounds = rounds.where("size > 0 and begin < target + 1")
    touched = F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("begin") + F.col("size") - 1) / block_words))
    pieces = rounds.select("row", "source_key", "begin", "size", F.explode(touched).alias("turn"))
    overlap = F.greatest(F.least("last", F.col("begin") + F.col("size")) - F.greatest("first", "begin"), F.lit(0))
    taken = pieces.join(schedule, ["source_key", "turn"]).groupBy("row").agg(F.sum(overlap).alias("taken"))
    return stream.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it whole, all columns kept.

    A document of which the mix takes a part is rounded to whole copies; that
    concerns the last document of each source only. Documents without words
    carry nothing to the mix and stay out. ``doc_id`` must be unique.
    """
    times = mix_sources(docs, seed).where("taken > 0").select(
        F.col("doc_id").alias("mixed_id"), F.round(F.col("taken") / F.col("size")).cast("int").alias("mixed_times"))
    copy = "copy" + "_" * max(map(len, docs.columns))  # longer than any column's own name
    rows = docs.join(times, docs["doc_id"] == times["mixed_id"]).where(times["mixed_times"] > 0)
    return rows.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), times["mixed_times"])).alias(copy)).drop(copy)
