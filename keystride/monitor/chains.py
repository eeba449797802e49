"""Following the log's resume links back to their roots.

Nearly every row resumes from the one before it, so the log is first contracted into segments of
consecutive rows. Only the segments are then chased, by pointer doubling: each pass halves the
distance to the root, so a chain of a billion segments takes thirty passes.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, struct, try_add, when

from keystride.functions.numbers import floor_div
from keystride.plans.joins import lookup_join
from keystride.sources.scratch import materialize, temporary_directory

_SEGMENT_KEY = ["job_id", "head"]


def resume_chains(log: DataFrame, segment_length: int = 2**16) -> DataFrame:
    """Per log row its ``root_iteration_num``, ``chain_depth``, ``is_broken`` and ``on_live_chain``.

    A row's parent is the lower-numbered row of its job that it resumed from, if that row exists. A
    chain is broken if its root names a row to resume from all the same. The live chain is the job's
    highest row with its ancestors; all other rows are side branches. No task sorts more than
    ``segment_length`` rows of one job together.
    """
    number = col("iteration_num")
    link = col("resume_iteration_num")
    block = Window.partitionBy("job_id", floor_div(number, segment_length)).orderBy(
        number
    )
    continues = (link == lag(number).over(block)) & (try_add(link, lit(1)) == number)
    rows = materialize(
        log.select("job_id", number, link)
        .withColumn("head", when(continues, None).otherwise(number))
        .withColumn("head", F.max("head").over(block))
    )

    with temporary_directory(log.sparkSession, "chains") as folder:
        paths = (f"{folder}/{number}" for number in count())
        segments = materialize(_build_segments(rows), next(paths))
        while not segments.filter(col("up").isNotNull()).isEmpty():
            segments = materialize(_pointer_jump(segments), next(paths))
        segments = materialize(segments)
    return lookup_join(rows, segments, _SEGMENT_KEY).select(
        "job_id",
        number,
        col("root").alias("root_iteration_num"),
        (col("depth") + (number - col("head"))).alias("chain_depth"),
        "is_broken",
        coalesce(number <= col("live_to"), lit(False)).alias("on_live_chain"),
    )


def _build_segments(rows: DataFrame) -> DataFrame:
    """One row per segment.

    ``up`` is the head of an ancestor segment, ``entry`` the row at which the chain enters it and
    ``depth`` the number of links to that head. Once ``up`` is null, ``root``, ``depth`` and
    ``is_broken`` are final. ``live_to`` is the segment's last row on the live chain, as far as known.
    """
    number = col("iteration_num")
    head = col("head")
    link = col("resume_iteration_num")
    # A head that cannot have a parent looks itself up, so that such heads do not share one null key.
    heads = rows.filter(number == head).withColumn(
        "entry", when(link < head, link).otherwise(head)
    )
    parents = rows.select("job_id", number.alias("entry"), head.alias("up"))
    newest = rows.groupBy("job_id").agg(
        F.max(head).alias("head"), F.max(number).alias("live_to")
    )
    up = when(col("entry") < head, col("up"))
    return (
        lookup_join(heads, parents, ["job_id", "entry"], "left")
        .join(newest, _SEGMENT_KEY, "left")
        .select(
            *_SEGMENT_KEY,
            up.alias("up"),
            "entry",
            coalesce(col("entry") - up + 1, lit(0)).alias("depth"),
            head.alias("root"),
            link.isNotNull().alias("is_broken"),
            "live_to",
        )
    )


def _pointer_jump(segments: DataFrame) -> DataFrame:
    """Point every segment at its ancestor's ancestor, after live segments have marked their ancestor."""
    is_open = col("up").isNotNull()
    ancestors = segments.select(
        "job_id",
        col("head").alias("up"),
        struct("up", "entry", "depth", "root", "is_broken").alias("ancestor"),
    )
    advanced = lookup_join(
        segments.filter(is_open), ancestors, ["job_id", "up"]
    ).select(
        *_SEGMENT_KEY,
        "ancestor.up",
        "ancestor.entry",
        (col("depth") + col("ancestor.depth")).alias("depth"),
        "ancestor.root",
        "ancestor.is_broken",
        "live_to",
    )
    marks = segments.filter(is_open & col("live_to").isNotNull()).select(
        "job_id", col("up").alias("head"), col("entry").alias("mark")
    )
    return (
        advanced.unionByName(segments.filter(~is_open))
        .join(marks, _SEGMENT_KEY, "left")
        .withColumn("live_to", coalesce("live_to", "mark"))
        .drop("mark")
    )
