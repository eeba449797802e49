"""Mixing sources to target weights by weighted sampling without replacement, with built-in functions only.

A source gets a budget of words. It is first taken whole as often as it fits the budget. The rest is
filled in the order of exponential keys divided by document quality (Efraimidis and Spirakis, 2006).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from keystride.llm.documents import (
    MIN_BUCKET_DOCUMENTS,
    document_key,
    to_keyed_rows,
    text_or_empty,
)
from keystride.llm.joins import broadcast_or_salted_join
from keystride.llm.staging import stage
from keystride.plans.ranking import RANK_COL, Ranking
from keystride.plans.scan import OrderedScan, running_sum

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Decide how often the mix takes each document. Texts are read once and never shuffled.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (its words; null has none),
    ``source_size``, ``target`` (the source's budget), ``copies``, ``taken`` (``size`` times ``copies``)
    and the ``key`` that ``apply_mix`` joins on. Documents stay whole: the one at the end of a budget is
    taken if more than half of it fits, so a source misses its target by at most half a document.

    Null is a source like any other. A source without words or without a positive weight gives nothing.
    Repeated rows count as separate documents. The result does not depend on the order or partitioning of rows.

    Args:
        weights: ``source`` and ``weight``.
        quality: an expression over ``docs``, by default 1. The chance of being drawn next is in
            proportion to it; documents for which it is null, NaN or not positive come last.
        share: the words of the mix, as a multiple of the words of all documents.
        max_epochs: the most times a document is taken. What a source cannot supply goes to the others.
    """
    quality = nanvl((lit(1) if quality is None else quality).cast("double"), lit(0.0))
    draw = xxhash64(lit(seed), document_key())
    uniform = (shiftrightunsigned(draw, 12) + 0.5) / 2.0**52
    sized = stage(
        docs.select(
            document_key("source").alias("key"),
            struct("source").alias("group"),
            regexp_count(text_or_empty(), lit(_WORD_PATTERN))
            .cast("long")
            .alias("size"),
            when(quality > 0, -log(uniform) / quality)
            .otherwise(float("inf"))
            .alias("arrival"),
            draw.alias("draw"),
        )
    )
    scan = OrderedScan(sized, ["arrival", "draw"], ["group"], MIN_BUCKET_DOCUMENTS)
    budgeted = broadcast_or_salted_join(
        sized, _compute_source_budgets(sized, weights, share, max_epochs), "group"
    )
    summed = scan.run(budgeted, {"words_so_far": running_sum(col("size"))})

    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    fits = col("words_so_far") - col("size") / 2 < col("target") - epochs * col(
        "source_size"
    )
    copies = epochs + fits.cast("long")
    taken = (copies * col("size")).alias("taken")
    return summed.select(
        "key.doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        taken,
        "key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mix itself: every document, with all its columns, as often as ``plan`` takes it.

    Of rows that agree in ``doc_id``, ``text`` and ``source``, one stands for all.
    """
    copies = (
        plan.filter(col("copies") > 0)
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"))
    )
    taken = to_keyed_rows(docs, "source").dropDuplicates(["key"]).join(copies, "key")
    return taken.withColumn("copy", explode(sequence(lit(1), "copies"))).select("row.*")


def build_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Weights that repeat ``cycle`` along the sources in code point order, with null last."""
    sources = (
        docs.select("source").distinct().withColumn("is_null", col("source").isNull())
    )
    weight = get(
        lit([float(value) for value in cycle]),
        ((col(RANK_COL) - 1) % len(cycle)).cast("int"),
    )
    return (
        Ranking(sources, ["is_null", "source"])
        .rows()
        .select("source", weight.alias("weight"))
    )


def length_quality(full_length: int = 1000) -> Column:
    """A plain quality weight that disfavours fragments: from 0.1 for no text to 1 from ``full_length`` bytes on."""
    return 0.1 + 0.9 * least(octet_length(text_or_empty()) / full_length, lit(1.0))


def _compute_source_budgets(
    sized: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Each source's ``source_size`` and ``target``: one rate times its weight, but no more than it can supply.

    The rate rises until the targets add up, with one aggregate over the sources per step.
    """
    usable = weights.filter(nanvl(col("weight").cast("double"), lit(0.0)) > 0)
    by_source = usable.groupBy(struct("source").alias("group")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sizes = sized.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = stage(sizes.join(by_source, "group", "left").fillna({"weight": 0.0}))
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    weight = col("weight")
    supply = col("source_size") * max_epochs
    rate = 0.0
    while True:
        is_full = weight * rate >= supply
        supplied, open_weight = sources.agg(
            F.sum(when(is_full, supply)), F.sum(when(~is_full, weight))
        ).first()
        higher = (budget - (supplied or 0)) / open_weight if open_weight else rate
        if higher <= rate:
            return sources.select(
                "group", "source_size", least(weight * rate, supply).alias("target")
            )
        rate = higher
