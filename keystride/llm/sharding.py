"""Partition documents by metadata into shards of roughly equal byte size, using the leaves of a k-d tree.

Each node is split along the dimension with the widest spread, at the byte-weighted median (or the matching
quantile for an odd number of shards). Medians are found by iteratively refining histograms over all rows
of the node, so building the tree never shuffles documents or collects them into a single task.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    get,
    length,
    lit,
    log1p,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from keystride.functions.numbers import LONG_MAX, div, long_array
from keystride.llm.documents import text_or_empty
from keystride.llm.staging import stage
from keystride.session import get_shuffle_partitions

ROW_OVERHEAD_BYTES = 16

# The sort key for a dimension packs the coordinate, a text hash and an id hash into one integer, in that
# order. This keeps identical texts adjacent while still allowing a large group of them to be split.
_COORDINATE_BITS = 20
_TEXT_BITS = 23
_ID_BITS = 20
# Slots are ordered by a hash of both id and text to avoid task skew from null or heavily duplicated ids.
_ORDER_BITS = 32
# A split may miss its median by this fraction of a shard, which saves passes and avoids splitting small groups.
_BALANCE_TOLERANCE = 0.001
_BINS_PER_PASS = 1 << 16
# Runs of slots are hash-partitioned, so using several per partition evens out collisions.
_RUNS_PER_PARTITION = 16


def default_dimensions(docs: DataFrame) -> list[Column]:
    """Return dimensions shared by identical texts: language (if present), log byte length and bytes per character."""
    size = octet_length(text_or_empty())
    language = [col("lang")] if "lang" in docs.columns else []
    return [*language, log1p(size), try_divide(size, length("text"))]


def assign_shards(
    docs: DataFrame,
    shard_count: int | None = None,
    target_bytes: int | None = None,
    dimensions: Sequence[Column] | None = None,
    keep: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return each row's ``keep`` columns plus ``size``, ``shard`` and ``slot``, overwriting any with those names.

    The size is the UTF-8 byte length of the text (0 for null) plus ``ROW_OVERHEAD_BYTES``. Slots are 0-based
    within each shard and ordered by a deterministic hash of id and text. A shard's size differs from the mean
    by at most the largest document or 0.2%; with too few documents, some shards are empty. Documents with
    identical text and metadata share a shard unless a split must fall between them. If their ids also match,
    they are placed as a single document.

    Args:
        shard_count: the number of shards. Specify either this or ``target_bytes``.
        target_bytes: the upper bound on the mean shard size.
        dimensions: expressions over ``docs``. Numeric values are min-max scaled, with null, NaN and
            infinities mapped to the minimum; other values are treated as categorical and hashed.
    """
    if (shard_count is None) == (target_bytes is None) or (
        shard_count or target_bytes or 0
    ) < 1:
        raise ValueError("give either a positive shard_count or positive target_bytes")
    dimensions = dimensions or default_dimensions(docs)
    size = (octet_length(text_or_empty()) + ROW_OVERHEAD_BYTES).cast("long")
    point_cols = [
        col("doc_id"),
        size.alias("size"),
        array(*[_to_numeric(docs, value) for value in dimensions]).alias("values"),
        (
            _hash_bits("text", _TEXT_BITS) * (1 << _ID_BITS)
            + _hash_bits("doc_id", _ID_BITS)
        ).alias("tie"),
        _hash_bits(struct(lit("slot"), "doc_id", "text"), _ORDER_BITS).alias("order"),
    ]
    points = stage(docs.select(*point_cols))
    tree = KdTree(points, len(dimensions))
    tree.grow(shard_count or max(-(-tree.total_bytes // target_bytes), 1))

    # Shards are balanced by bytes, so equal hash ranges split them all into runs of roughly equal size.
    run_count = -(
        -_RUNS_PER_PARTITION
        * get_shuffle_partitions(docs.sparkSession)
        // len(tree.shards)
    )
    run = shiftright(col("order") * run_count, _ORDER_BITS)
    run_sizes = tree.with_shard(points).groupBy("shard", run.alias("run")).count()
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - col(
        "count"
    )
    # Small enough to broadcast at one row per run: a few per shuffle partition, or one per shard.
    run_offsets = broadcast(
        run_sizes.select("shard", "run", offset.alias("first_slot"))
    )

    rows = tree.with_shard(
        docs.select(*point_cols, struct(*keep).alias("row"))
    ).withColumn("run", run)
    rank_in_run = row_number().over(
        Window.partitionBy("shard", "run").orderBy("order", "doc_id", "tie")
    )
    row = col("row").withField("size", col("size")).withField("shard", col("shard"))
    with_slots = rows.join(run_offsets, ["shard", "run"]).withColumn(
        "slot", col("first_slot") + rank_in_run - 1
    )
    return with_slots.select(row.withField("slot", col("slot")).alias("row")).select(
        "row.*"
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` as Parquet, partitioned by shard with each file sorted by slot."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


@dataclass
class _MedianSearch:
    """The key range containing a node's split point, and how many of its bytes (``wanted``) belong on the left."""

    low: int
    high: int
    wanted: float

    def narrow(self, bins: Sequence[Row], tolerance: float) -> int | None:
        """Narrow the range to the bin containing the median. Return the split point, or None if not yet converged."""
        for bin_row in bins:
            if self.wanted <= bin_row.size or bin_row is bins[-1]:
                break
            self.wanted -= bin_row.size
        self.low, self.high, excess = (
            bin_row.low,
            bin_row.high,
            bin_row.size - self.wanted,
        )
        if self.low < self.high and min(self.wanted, excess) > tolerance:
            return None
        return self.high if excess <= self.wanted else self.low - 1


@dataclass
class KdTree:
    """A k-d tree over points with ``size``, ``values`` and ``tie``. Node 1 is the root; n has children 2n and 2n + 1.

    The data collected to the driver scales with the number of shards, not the number of points.

    Attributes:
        dimension: the split dimension of each internal node.
        cut: the split point of each internal node, which is the maximum key routed to its left child.
        shards: the range of shards under each node at the deepest level.
    """

    points: DataFrame
    dimension_count: int
    depth: int = 0
    dimension: dict[int, int] = field(default_factory=dict)
    cut: dict[int, int] = field(default_factory=dict)
    shards: dict[int, range] = field(default_factory=dict)

    def __post_init__(self) -> None:
        values = [col("values")[dim] for dim in range(self.dimension_count)]
        stats = self.points.agg(
            F.sum("size"), array(*map(F.min, values)), array(*map(F.max, values))
        )
        total_bytes, lows, highs = stats.first()
        self.total_bytes = total_bytes or 0
        self._keys = array(*map(_key, values, lows, highs))

    def grow(self, shard_count: int) -> None:
        """Build the tree level by level, splitting all nodes of a level at once, until there is one leaf per shard."""
        self.shards, shard_bytes = {
            1: range(shard_count)
        }, self.total_bytes / shard_count
        while len(self.shards) < shard_count:
            self._find_cuts(
                self._choose_dimensions(shard_bytes), _BALANCE_TOLERANCE * shard_bytes
            )
            children = {
                2 * node + side: half
                for node, shards in self.shards.items()
                for side, half in _bisect_shards(shards)
            }
            self.shards, self.depth = {
                node: shards for node, shards in children.items() if shards
            }, self.depth + 1

    def with_shard(self, points: DataFrame) -> DataFrame:
        """Add the ``shard`` of each point's leaf and drop ``values``."""
        shard = _lookup_by_node(
            {node: shards.start for node, shards in self.shards.items()}, col("node")
        )
        return (
            self._descend(points)
            .withColumn("shard", shard.cast("int"))
            .drop("values", "keys", "node")
        )

    def _descend(self, points: DataFrame) -> DataFrame:
        """Add each point's ``keys`` and its ``node`` at the deepest level. Unsplit nodes route all points left."""

        def select_child(node: Column, _: Column) -> Column:
            return 2 * node + (
                self._key_at(node) > _lookup_by_node(self.cut, node, LONG_MAX)
            ).cast("int")

        node = aggregate(array_repeat(lit(0), self.depth), lit(1), select_child)
        # The explode prevents Spark from re-evaluating the traversal in every expression that uses its result.
        return points.withColumn("keys", self._keys).withColumn(
            "node", explode(array(node))
        )

    def _key_at(self, node: Column) -> Column:
        return get("keys", _lookup_by_node(self.dimension, node).cast("int"))

    def _choose_dimensions(self, shard_bytes: float) -> dict[int, _MedianSearch]:
        """Choose split dimensions and return searches that target ideal shard boundaries, so errors do not compound."""
        keys = [col("keys")[dim] for dim in range(self.dimension_count)]
        node_stats = self._descend(self.points).groupBy("node")
        node_stats = node_stats.agg(
            F.sum("size"), array(*map(F.min, keys)), array(*map(F.max, keys))
        )
        searches, bytes_before = {}, 0
        for node, size, lows, highs in sorted(node_stats.collect()):
            if len(shards := self.shards[node]) > 1:
                widths = [high - low for low, high in zip(lows, highs)]
                split_dim = self.dimension[node] = widths.index(max(widths))
                (_, left), _ = _bisect_shards(shards)
                searches[node] = _MedianSearch(
                    lows[split_dim],
                    highs[split_dim],
                    left.stop * shard_bytes - bytes_before,
                )
            bytes_before += size
        return searches

    def _find_cuts(self, searches: dict[int, _MedianSearch], tolerance: float) -> None:
        while searches:
            for node, bins in self._histograms(searches).items():
                if (split_point := searches[node].narrow(bins, tolerance)) is not None:
                    self.cut[node] = split_point
                    del searches[node]

    def _histograms(self, searches: dict[int, _MedianSearch]) -> dict[int, list[Row]]:
        """Return the non-empty bins of each search's range in key order, with their byte size and min and max key."""
        bin_count = max(min(_BINS_PER_PASS // len(searches), 1024), 16)
        node = col("node")
        key = col("key")
        low = _lookup_by_node(
            {node_id: search.low for node_id, search in searches.items()}, node
        )
        high = _lookup_by_node(
            {node_id: search.high for node_id, search in searches.items()}, node, -1
        )
        in_range = (
            self._descend(self.points)
            .withColumn("key", self._key_at(node))
            .filter(key.between(low, high))
        )
        bins = in_range.groupBy(
            "node", div(key - low, div(high - low, bin_count) + 1).alias("bin")
        )
        bins = bins.agg(
            F.sum("size").alias("size"),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
        )
        histograms = defaultdict(list)
        for bin_row in sorted(bins.collect()):
            histograms[bin_row.node].append(bin_row)
        return histograms


def _bisect_shards(shards: range) -> list[tuple[int, range]]:
    middle = (len(shards) + 1) // 2
    return [(0, shards[:middle]), (1, shards[middle:])]


def _lookup_by_node(values: dict[int, int], node: Column, default: int = 0) -> Column:
    lookup_table = long_array(
        values.get(node_id, default) for node_id in range(max(values, default=0) + 1)
    )
    return coalesce(get(lookup_table, node), lit(default))


def _hash_bits(value: Column | str, bits: int) -> Column:
    return shiftrightunsigned(xxhash64(value), 64 - bits)


def _to_numeric(docs: DataFrame, value: Column) -> Column:
    if not isinstance(docs.select(value).schema[0].dataType, NumericType):
        return _hash_bits(value, _COORDINATE_BITS).cast("double")
    return when(F.abs(value.cast("double")) < float("inf"), value.cast("double"))


def _key(value: Column, low: float | None, high: float | None) -> Column:
    if low == high:
        return col("tie")
    scaled = (coalesce(value, lit(low)) / 2 - low / 2) / (high / 2 - low / 2)
    return shiftleft(
        floor(scaled * ((1 << _COORDINATE_BITS) - 1)), _TEXT_BITS + _ID_BITS
    ) + col("tie")
