"""Mixing sources to target weights by systematic sampling.

Every document of a source is worth the same number of copies, the source's
target over its size. Along the source, shortest documents first, these add up;
one random offset is added, and a document is taken once for each whole number
that the running total crosses in it. As neighbours are of like length, what a
source gives differs from its target by about one long document at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievekit.llm.rows import stored

BLANKS = " \t\n\x0b\f\r"
# Columns that the plan adds.
ADDED = ("size", "source_size", "target", "copies")


def word_count(text: Column) -> Column:
    """Runs without ASCII white space in ``text``; none for a null text."""
    # Each word becomes one letter, and what is left between them is taken out.
    letters = F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x"), BLANKS, "")
    return F.coalesce(F.length(letters), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: list[int], share: float, most: int) -> DataFrame:
    """``sources(source, source_size)`` with ``target``, the size each should have in the mix.

    The sources in code-point order, null last, have the ``weights`` in turn.
    Together they get ``share`` times all sizes, none more than ``most`` times
    its own; what one can't use goes to the others by weight. There is one row
    for each source, so ordering them in a single task stays small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn(
        "cap", F.col("source_size") * most
    )
    # With the k sources full that fill up first, the others share the rest at
    # one rate by weight. The true rate is the largest of these over all k.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rates = weighed.withColumn("rate", (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / open_weight)
    target = F.least(F.col("cap").cast("double"), F.max("rate").over(everything) * F.col("weight"))
    return rates.select("source", "source_size", target.alias("target"))


def with_copies(
    docs: DataFrame,
    weights: list[int],
    share: float = 1.5,
    most: int = 2,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 1,
) -> DataFrame:
    """``docs`` without its text, with the number of ``copies`` that the mix takes of each row.

    ``size`` is the row's number of words, ``source_size`` that of its source
    and ``target`` what the source should have in the mix (see ``targets``). No
    row is taken more than ``most`` times. Null texts have size 0, rows without
    a source are a source of their own, and a repeated row counts each time.
    Columns named as the new ones give way to them. The result depends on the
    rows and the seed alone, not on how they are partitioned.
    """
    if not 0 <= share <= most or min(weights) <= 0:
        raise ValueError("share must be 0 to most, and weights above 0")
    kept = F.struct(*[c for c in docs.columns if c != text and c.lower() not in ADDED])
    sized = docs.select(kept.alias("row"), F.col(id).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    sized = stored(sized, "sizes")

    # Ranges of the whole order split any source, and any length, over many tasks.
    order = ["source", "size", F.xxhash64("id", F.lit(seed)), "id"]
    ordered = sized.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = stored(ordered.withColumn("part", F.shiftright("place", 33)), "ordered")
    stretches = stored(
        placed.groupBy("part", "source").agg(F.count("*").alias("rows"), F.min("place").alias("first"), F.sum("size").alias("size")),
        "stretches",
    )
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")
    starts = stretches.select("part", "source", before.alias("before"))
    sources = targets(stretches.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    same_source = F.col("a.source").eqNullSafe(F.col("b.source"))
    plan = starts.alias("a").join(sources.alias("b"), same_source).select("a.*", "source_size", "target")

    # Decimals add up exactly, so that no rounding gives a document one copy too many.
    each = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).cast("decimal(18,16)")
    offset = (F.pmod(F.xxhash64("a.source", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)).cast("decimal(16,16)")

    def crossed(count: Column) -> Column:
        return F.floor(count.cast("decimal(18,0)") * each + offset).cast("long")

    upto = F.col("place") + F.col("before")
    joined = placed.alias("a").join(plan.alias("b"), (F.col("a.part") == F.col("b.part")) & same_source)
    return joined.select("row.*", "size", "source_size", "target", (crossed(upto + 1) - crossed(upto)).alias("copies"))


def mixed(
    docs: DataFrame, weights: list[int], id: str = "doc_id", text: str = "text", source: str = "source", **options
) -> DataFrame:
    """The rows of the mix: each row of ``docs`` as often as ``with_copies`` says."""
    whole = docs.select(F.struct("*").alias("whole"), F.col(id).alias("id"), F.col(text).alias("text"), F.col(source).alias("source"))
    planned = with_copies(whole, weights, id="id", **options).where("copies > 0")
    return planned.select("whole", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("whole.*")
