"""Mixing sources to target weights by weighted fair queueing.

Every source offers its documents in shuffled order, up to three times over.  An
offer's virtual finish time is the source's words so far divided by its weight, so
taking offers in order of finish time keeps the sources at their weights until one
is used up.  The mix is the offers up to the word budget.

Running totals are built in two levels (slices of the order, then rows in a slice),
so that a source with most of the rows is never summed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.storage import stored

REPEATS = 3
WEIGHTS = (5, 2, 1)
#: Slices that each source's order, and the mix's order, are cut into.
SLICES = 4096

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sources: DataFrame) -> DataFrame:
    """Each source's weight and target, from (source, source_size, weight).

    Targets share the total of all sizes by weight.  None exceeds REPEATS times its source's
    size; what a used-up source leaves is shared by weight among the others.  That is the one
    fair level: every source gets weight x level words or its most.  One row per source.
    """
    most = F.col("source_size") * REPEATS
    by_need = Window.orderBy(most / F.col("weight"), "source")
    used_up = F.coalesce(F.sum(most).over(by_need.rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(0))
    open_weight = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(Window.partitionBy()) - used_up) / open_weight
    leveled = sources.withColumn("_level", F.when(level * F.col("weight") <= most, level))
    fair = F.coalesce(F.max("_level").over(Window.partitionBy()), F.lit(0.0))
    return leveled.withColumn("level", fair).withColumn(
        "target", F.least(most.cast("double"), F.col("weight") * F.col("level"))).drop("_level")


def cycle_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Give sources in code point order, null last, the weights in turn."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")))


def _slice(fraction: Column) -> Column:
    return F.least(F.floor(fraction * SLICES), F.lit(SLICES)).cast("int")


def mix_sources(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", seed: int = 0) -> DataFrame:
    """How often the mix takes each document: one row per document row.

    Returns the id, size (words), source_size, target, copies (0 to REPEATS), taken
    (size x copies) and `_key`, a hash of the row's id, source and text.  The order is a
    hash of the row, so reruns agree.  Null text has size 0; documents of size 0 are
    taken with the words around them; null is a source like any other; a corpus without
    words gives targets of 0.  Repeated rows are separate offers.  Other columns are ignored.
    """
    rows = stored(documents.select(
        F.col(doc_id).alias("id"), F.col(source).cast("string").alias("source"),
        word_count(F.col(text)).alias("size"), row_key(doc_id, text, source, seed).alias("_key")), "mix-sizes")
    # The text is read once; from here on only these four columns move.
    in_order = (F.col("_key") / 2.0 ** 64) + 0.5
    rows = rows.withColumn("_slice", _slice(in_order)).withColumn(
        "_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))

    parts = rows.groupBy("_source", "_slice").agg(
        F.first("source").alias("source"), F.sum("size").alias("_size"))
    targets = source_targets(cycle_weights(
        parts.groupBy("source").agg(F.sum("_size").alias("source_size"))))
    before = F.sum("_size").over(Window.partitionBy("_source").orderBy("_slice")) - F.col("_size")
    starts = parts.withColumn("_before", before).join(
        targets.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),
                       "source_size", "weight", "level", "target"), "_source").drop("_size", "source")

    own = Window.partitionBy("_source", "_slice").orderBy("_key", "id").rowsBetween(
        Window.unboundedPreceding, 0)
    queued = stored(rows.join(starts, ["_source", "_slice"]).withColumn(
        "_words", F.col("_before") + F.sum("size").over(own)).select(
        "id", "size", "source_size", "target", "_key", "weight", "level", "_words"), "mix-queue")

    last = _last_finish(queued)
    copies = sum((F.when(finish <= F.lit(last), 1).otherwise(0) for finish in _finishes()), F.lit(0))
    return queued.withColumn("copies", copies).select(
        F.col("id").alias(doc_id), "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"), "_key")


def row_key(doc_id: str, text: str, source: str, seed: int = 0) -> Column:
    return F.xxhash64(F.lit(seed), F.col(doc_id), F.col(source).cast("string"), F.col(text))


def _finishes() -> list[Column]:
    """The virtual finish times of a document's offers."""
    return [(F.col("_words") + k * F.col("source_size")) / F.col("weight") for k in range(REPEATS)]


def _last_finish(queued: DataFrame) -> float:
    """The finish time up to which the offers' words stay within the budget, the corpus's size."""
    offers = queued.select("size", "level", F.explode(F.array(*_finishes())).alias("finish"))
    offers = offers.withColumn("_slice", F.coalesce(
        _slice(F.col("finish") / (F.col("level") * 2)), F.lit(0)))
    budget = queued.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    slices = offers.groupBy("_slice").agg(F.sum("size").alias("words")).withColumn(
        "upto", F.sum("words").over(Window.orderBy("_slice")))
    full = slices.filter(F.col("upto") > budget).orderBy("_slice").first()
    if full is None:
        return float("inf")
    room = budget - (full["upto"] - full["words"])
    upto = F.sum("size").over(Window.orderBy("finish"))
    edge = offers.filter(F.col("_slice") == full["_slice"]).withColumn("_upto", upto)
    within = edge.filter(F.col("_upto") <= room).agg(F.max("finish")).first()[0]
    if within is not None:
        return within
    below = offers.filter(F.col("_slice") < full["_slice"]).agg(F.max("finish")).first()[0]
    return below if below is not None else -1.0


def take_mix(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
             source: str = "source", seed: int = 0) -> DataFrame:
    """The mix itself: document rows with all their columns, repeated as often as taken."""
    taken = mix_sources(documents, doc_id, text, source, seed).groupBy("_key").agg(
        F.sum("copies").cast("int").alias("_copies")).filter("_copies > 0")
    keyed = documents.withColumn("_key", row_key(doc_id, text, source, seed))
    one = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    chosen = keyed.withColumn("_row", one).filter("_row = 1").join(taken, "_key")
    return chosen.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(
        *(chosen[f"`{c}`"] for c in documents.columns))
