"""Mix sources to target weights with a low-discrepancy schedule of equal blocks.

Each source is one stream of words: its documents in a repeatable random order, read again from the start when it ends,
and cut into equal blocks.  The schedule draws one point per slot from the van der Corput sequence (the slot's bits
reversed) and maps it through the cumulative block counts of the sources, which gives the slot to a source.  A source's
slots, ranked by time, play its blocks in turn.  So any stretch of the schedule holds every source in nearly its target
share, and the whole schedule gives each source its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 4096
#: Pieces of the random order in which positions are summed; a source of any size is spread over them.
ORDER_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of runs of anything but space and the ASCII controls 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text if isinstance(text, Column) else F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What to take from each source: (source, source_size, target, target_words, from_block, blocks, all_blocks).

    ``blocks`` holds the source's target, and ``from_block`` counts the blocks of the sources before it, of all ``all_blocks``.

    ``sizes`` holds (source, source_size), one row per source, so the windows below, which see all of it,
    hold as many rows as there are sources.  Weights repeat over the sources in code-point order, null last.
    No target exceeds ``most`` times its source; the excess goes to the others by weight.  In order of
    ``most * size / weight`` the capped sources come first, which gives the final level directly.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    by_level = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    t = sizes.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * F.lit(float(most)))
    t = t.withColumn("_full_at", F.col("_cap") / F.col("_weight"))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(share) * F.sum("source_size").over(every) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    open_weight = F.sum("_weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    t = t.withColumn("_level", left / open_weight)
    # the first source that can take its level sets it for all after it
    t = t.withColumn("_level", F.first(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level")), ignorenulls=True).over(
        by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    t = t.withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap"))))
    t = t.withColumn("_words", F.round("target").cast("long"))
    line = by_name.rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("blocks", F.ceil(F.col("_words") / block_words))
    return t.select("source", "source_size", "target", F.col("_words").alias("target_words"),
                    F.coalesce(F.sum("blocks").over(line), F.lit(0)).alias("from_block"), "blocks", F.sum("blocks").over(every).alias("all_blocks"))


def nth_slot(from_block: str, blocks: str, all_blocks: str, rank: str) -> str:
    """SQL for the slot of a source's block number ``rank``: the ``rank``-th smallest slot whose point falls to the source.

    A slot's highest bit is its point's lowest, so the slot is found bit by bit: how many of the source's points end in
    the bits chosen so far and a 0 says whether the next bit is 0 or 1.
    """
    ending = "({x} - s.point + 2 * s.step - 1) div (2 * s.step)"  # points below x that end in a 0 and the chosen bits
    zeros = f"({ending.format(x=f'({from_block} + {blocks})')} - {ending.format(x=from_block)})"
    chosen = f"""if(s.rank < {zeros},
        named_struct('rank', s.rank, 'point', s.point, 'step', s.step * 2, 'slot', s.slot * 2),
        named_struct('rank', s.rank - {zeros}, 'point', s.point + s.step, 'step', s.step * 2, 'slot', s.slot * 2 + 1))"""
    start = f"named_struct('rank', cast({rank} AS bigint), 'point', 0L, 'step', 1L, 'slot', 0L)"
    return f"aggregate(sequence(1, length(bin({all_blocks} - 1))), {start}, (s, bit) -> {chosen}, s -> s.slot)"


def mixed(docs: DataFrame, *, text: str = "text", size: str | None = None, doc_id: str = "doc_id", source: str = "source",
          weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS, seed: int = 7, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every document with its place in the mix; all columns of ``docs`` are kept in the struct ``row``.

    Adds size (from the column ``size``, or counted in ``text``), the columns of ``source_targets`` and at_word, where
    the document starts in its source's stream.  Positions are summed in two steps, over pieces of the random order and then inside a
    piece, so no task holds a whole source.  The order depends on ids and sizes only: reruns agree.
    Repeated ids are separate documents; a null id or source is a value like any other.
    """
    place = F.xxhash64(F.col(f"`{doc_id}`"), F.lit(seed))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{doc_id}`").alias("_id"),
                       F.col(f"`{source}`").alias("source"), (F.col(f"`{size}`") if size else word_count(f"`{text}`")).alias("size"), place.alias("_place"))
    rows = rows.withColumn("_piece", F.shiftright("_place", 64 - ORDER_BITS))
    pieces = rows.groupBy("source", "_piece").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("source").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
    sizes = pieces.groupBy("source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(sizes, weights, share, most, block_words).withColumnRenamed("source", "_target_of")
    pieces = pieces.withColumnsRenamed({"source": "_source", "_piece": "_p"})
    pieces = pieces.join(targets, F.col("_source").eqNullSafe(F.col("_target_of"))).drop("_target_of", "_words")
    inside = Window.partitionBy("source", "_piece").orderBy("_place", "_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(pieces, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_piece") == F.col("_p")))
    return placed.select("row", "source", "size", "source_size", "target", "target_words", "from_block", "blocks", "all_blocks",
                         (F.col("_before") + F.col("_inside")).alias("at_word"))


def scheduled(placed: DataFrame, most: int = MOST_REPEATS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add ``plays``: what the schedule takes of each document, cut at the blocks, an array of

    (pass, slot, first_word, n_words).  Exploding it and sorting by slot gives the mix in playing order;
    pieces of one block share a slot.  Documents beyond their source's target have an empty array.
    """
    start = "p * source_size + at_word"
    one_pass = f"""
        transform(
            CASE WHEN size > 0 AND target_words > {start} THEN sequence(
                ({start}) div {block_words}, (least({start} + size, target_words) - 1) div {block_words}
            ) ELSE cast(array() AS array<bigint>) END,
            b -> named_struct(
                'pass', p,
                'slot', {nth_slot("from_block", "blocks", "all_blocks", "b")},
                'first_word', greatest(0, b * {block_words} - ({start})),
                'n_words', least((b + 1) * {block_words}, {start} + size, target_words) - greatest(b * {block_words}, {start})))"""
    return placed.withColumn("plays", F.expr(f"flatten(transform(sequence(0, {most - 1}), p -> {one_pass}))"))


def words_taken(plays: str | Column = "plays") -> Column:
    """Words of a document that the mix plays, repeats counted."""
    return F.aggregate(plays, F.lit(0).cast("long"), lambda total, x: total + x["n_words"])


def first_slot(plays: str | Column = "plays") -> Column:
    """When the mix first plays a document; null if it never does."""
    return F.array_min(F.transform(plays, lambda x: x["slot"]))


def mixed_documents(docs: DataFrame, *, text: str = "text", most: int = MOST_REPEATS, block_words: int = BLOCK_WORDS, **options) -> DataFrame:
    """The mix as whole documents in playing order, with the columns of ``docs``: one row for each pass that takes a document.

    A document in which its source's target ends is taken if at least half of it lies before the end, so a source misses its target by
    half a document at most.  A document without words counts for no target and is kept once, at the end.
    """
    places = mixed(docs, text=text, most=most, block_words=block_words, **options)
    passes = scheduled(places, most, block_words).withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
    own = F.filter("plays", lambda x: x["pass"] == F.col("_pass"))
    taken = passes.select("row", "size", "_pass", words_taken(own).alias("_taken"), first_slot(own).alias("_slot"))
    taken = taken.where("(size > 0 AND 2 * _taken >= size) OR (size = 0 AND _pass = 0)")
    return taken.orderBy(F.col("_slot").asc_nulls_last()).select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
