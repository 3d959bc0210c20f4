"""Partition documents with a k-d tree into size-balanced shards with narrow metadata ranges.

Each node is split at the weighted median of its widest dimension, measured relative to the whole
table. A node assigned an odd number of shards is split as close to the median as whole shards
allow. Medians for all nodes of a level are found together by iterative histogram refinement, so
building the tree does not sort or shuffle rows. Only one summary row per node is collected to the
driver. String dimensions are first joined to their ranks, which shuffles rows only if the rank
table is too large to broadcast.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    from_json,
    get,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    when,
    width_bucket,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BinaryType, StringType

from crewledger.operators.joins import lookup_join
from crewledger.operators.sequences import Sequences, sum_before
from crewledger.sources.scratch import materialize

# The tree is embedded in the query plan, so its size must be bounded.
MAX_SHARDS = 1 << 20

_NUM_BINS = 4096
_HASH_BITS = 48
# Sort order within a node: the coordinate on its widest axis, then two tie-breaking hashes.
_SORT_COLUMNS = ("value", "group", "tie")


def shard_documents(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    shards: int | None = None,
    target_bytes: int = 1 << 30,
    tolerance: float = 0.002,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add a zero-based ``shard`` column. The count is ``shards``, or derived from ``target_bytes``.

    Dimensions may be numbers, dates, times or strings. Strings are mapped to their rank among the
    column's distinct values, compared on all their bytes. Null and non-finite values are treated as
    the minimum. Rows are weighted by ``document_bytes``. A split may be off by ``tolerance`` times
    the shard size in bytes, or by the largest row if that is greater. Duplicate texts with the same
    coordinates stay together unless their total size exceeds both limits; they are then split by
    key, so shards stay balanced even if a third of the table is copies of one text.

    Each input row produces one output row, and rows with the same key, text and dimensions go to
    the same shard. Null keys and texts are treated as ordinary values. A shard is empty only if
    there are too few rows, or if it is adjacent to a row larger than a shard. Empty input produces
    empty output.
    """
    if not dimensions:
        raise ValueError("sharding needs at least one dimension")
    axis_cols = [f"axis_{i}" for i in range(len(dimensions))]
    coords_df = docs.select(
        struct("*").alias("row"),
        *(col(name).alias(axis_col) for name, axis_col in zip(dimensions, axis_cols)),
        document_bytes(text).alias("weight"),
        _hash_as_double(text).alias("group"),
        _hash_as_double(key).alias("tie"),
    )
    for axis_col in axis_cols:
        coords_df = _with_coordinate(coords_df, axis_col)
    coords_df = coords_df.withColumn("point", array(*axis_cols)).drop(*axis_cols)
    points_df = materialize(coords_df.drop("row"))
    table_stats = points_df.agg(
        *_point_bounds_aggs(len(dimensions)), F.max("weight").alias("heaviest")
    ).first()
    shards = shards or max(1, ceil((table_stats.weight or 0) / target_bytes))
    if not 0 < shards <= MAX_SHARDS:
        raise ValueError(
            f"the number of shards must be from 1 to {MAX_SHARDS}, not {shards}"
        )
    tree = _PartitionTree(
        table_stats,
        slack=tolerance * (table_stats.weight or 0) / shards,
        nodes=[range(shards)],
    )
    while table_stats.weight and max(map(len, tree.nodes)) > 1:
        tree.split_level(points_df)
    shard_id = _lookup_by_node([node.start for node in tree.nodes], "int")
    row_with_shard = col("row").withField("shard", shard_id)
    return tree.route(coords_df).select(row_with_shard.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet directory partitioned by ``shard``, and read them back.

    Large shards are written by multiple tasks.
    """
    rebalanced_df = sharded.hint("rebalance", "shard")
    rebalanced_df.write.parquet(path, partitionBy="shard", compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def assign_slots(sharded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``slot``, a zero-based row number within each shard, ordered by key with nulls first.

    Rows with duplicate keys get consecutive slots in arbitrary order.
    """
    keyed_df = materialize(
        sharded.select(struct("*").alias("row"), "shard", col(key).alias("key"))
    )
    numbered_df = Sequences.sliced(keyed_df, ["shard"], ["key"]).fold(
        keyed_df, slot=sum_before(lit(1))
    )
    row_with_slot = col("row").withField("slot", col("slot"))
    return numbered_df.select(row_with_slot.alias("row")).select("row.*")


def document_bytes(text: str = "text") -> Column:
    """Return the text's size in UTF-8 bytes (0 if null), plus 16 for the key and framing."""
    return zeroifnull(octet_length(text)).cast("long") + 16


@dataclass
class _PartitionTree:
    """A k-d tree built level by level. Node ``n`` has children ``2n`` and ``2n + 1``."""

    whole: Row
    slack: float
    # The range of shard ids assigned to each leaf node.
    nodes: list[range]
    levels: list[list[dict | None]] = field(default_factory=list)

    def route(self, points_df: DataFrame) -> DataFrame:
        """Add a ``node`` column identifying the leaf that contains each point."""
        axis_minimums = enumerate(self.whole.low)
        filled_coords = (
            coalesce(col("point")[axis], lit(low or 0.0)) for axis, low in axis_minimums
        )
        points_df = points_df.withColumns(
            {"point": array(*filled_coords), "node": lit(0)}
        )
        for splits in self.levels:
            points_df = points_df.withColumn(
                "cut", _lookup_by_node(splits, "struct<axis:int, at:array<double>>")
            )
            is_right_child = array(get("point", "cut.axis"), "group", "tie") > col(
                "cut.at"
            )
            points_df = points_df.withColumn(
                "node", 2 * col("node") + when(is_right_child, 1).otherwise(0)
            )
        return points_df

    def split_level(self, points_df: DataFrame) -> None:
        """Split every leaf node that is assigned more than one shard."""
        routed_df = self.route(points_df)
        searches = {
            node_stats.node: self._first_search(node_stats)
            for node_stats in routed_df.groupBy("node")
            .agg(*_point_bounds_aggs(len(self.whole.low)))
            .collect()
            if len(self.nodes[node_stats.node]) > 1
        }
        splits = [None] * len(self.nodes)
        while searches:
            boxes = _narrow_median_search(
                routed_df, [searches.get(node) for node in range(len(self.nodes))]
            )
            searches = {
                box.node: box.asDict() for box in boxes if not self._is_settled(box)
            }
            for box in boxes:
                splits[box.node] = _split_at_box_edge(box)
        self.levels.append(splits)
        self.nodes = [child for node in self.nodes for child in _bisect_shards(node)]

    def _first_search(self, node_stats: Row) -> dict:
        def relative_width(axis: int) -> float:
            table_span = (self.whole.high[axis] or 0.0) - (self.whole.low[axis] or 0.0)
            return (
                table_span
                and (node_stats.high[axis] - node_stats.low[axis]) / table_span
            )

        axis = max(range(len(node_stats.low)), key=relative_width)
        shards = self.nodes[node_stats.node]
        return {
            "axis": axis,
            "low": [node_stats.low[axis], 0.0, 0.0],
            "high": [node_stats.high[axis], 2.0**_HASH_BITS, 2.0**_HASH_BITS],
            "wanted": node_stats.weight * len(_bisect_shards(shards)[0]) / len(shards),
        }

    def _is_settled(self, box: Row) -> bool:
        is_small_duplicate_group = (
            box.low[:2] == box.high[:2] and box.weight <= self.whole.heaviest
        )
        return (
            box.weight <= self.slack or is_small_duplicate_group or box.low == box.high
        )


def _narrow_median_search(
    routed_df: DataFrame, searches: list[dict | None]
) -> list[Row]:
    """Narrow each node's bounding box to the histogram bin where cumulative bytes reach ``wanted``.

    Each box is binned on the first of ``_SORT_COLUMNS`` in which it has nonzero width.
    """
    search_schema = (
        "struct<axis:int, low:array<double>, high:array<double>, wanted:double>"
    )
    points_df = routed_df.withColumn("search", _lookup_by_node(searches, search_schema))
    points_df = points_df.withColumn("value", get("point", "search.axis"))
    is_inside, bins = lit(True), []
    for i, col_name in enumerate(_SORT_COLUMNS):
        low = col("search.low")[i]
        high = col("search.high")[i]
        is_inside &= col(col_name).between(low, high)
        bins.append(width_bucket(col_name, low, high, _NUM_BINS))
    # Rows outside the box go to a null bin that sorts last. Filtering them out would make the
    # optimizer inline each tree level's expression into every level below it.
    bin_id = when(is_inside, coalesce(*bins)).alias("bin")
    bin_window = Window.partitionBy("node").orderBy(asc_nulls_last("bin"))
    return (
        points_df.groupBy("node", "search.axis", "search.wanted", bin_id)
        .agg(*_bounds_aggs(list(map(col, _SORT_COLUMNS))))
        .withColumn(
            "wanted", col("wanted") - (F.sum("weight").over(bin_window) - col("weight"))
        )
        .filter((col("wanted") >= 0) & (col("wanted") < col("weight")))
        .collect()
    )


def _split_at_box_edge(box: Row) -> dict:
    """Return a split at whichever edge of the bounding box is closer to the median inside it."""
    if 2 * box.wanted >= box.weight:
        return {"axis": box.axis, "at": box.high}
    value, text_hash, key_hash = box.low
    return {"axis": box.axis, "at": [value, text_hash, key_hash - 1]}


def _bisect_shards(shards: range) -> tuple[range, range]:
    middle = ceil(len(shards) / 2)
    return shards[:middle], shards[middle:]


def _point_bounds_aggs(num_dimensions: int) -> list[Column]:
    return _bounds_aggs([col("point")[axis] for axis in range(num_dimensions)])


def _bounds_aggs(columns: list[Column]) -> list[Column]:
    return [
        array(*map(F.min, columns)).alias("low"),
        array(*map(F.max, columns)).alias("high"),
        F.sum("weight").alias("weight"),
    ]


def _lookup_by_node(values: list, element_type: str) -> Column:
    """Return the element of ``values`` at the index given by each row's ``node``."""
    return get(from_json(lit(json.dumps(values)), f"array<{element_type}>"), "node")


def _with_coordinate(df: DataFrame, axis_col: str) -> DataFrame:
    """Convert a column to doubles that preserve its order; non-finite values become null."""
    value = col(axis_col)
    data_type = df.schema[axis_col].dataType
    if isinstance(data_type, StringType | BinaryType):
        df = df.withColumn(axis_col, value.cast("binary"))
        df = lookup_join(df, _rank_distinct_values(df, axis_col), [axis_col])
        value = col("rank")
    elif data_type.simpleString() in ("date", "timestamp_ntz"):
        value = value.cast("timestamp")
    value = value.cast("double")
    return df.withColumn(axis_col, when(F.abs(value) < float("inf"), value)).drop(
        "rank"
    )


def _rank_distinct_values(df: DataFrame, axis_col: str) -> DataFrame:
    """Return a column's distinct non-null values, each with its zero-based ``rank``."""
    distinct_df = materialize(
        df.select(axis_col).dropna().distinct().withColumn("sequence", lit(0))
    )
    ranked_df = Sequences.sliced(distinct_df, ["sequence"], [axis_col]).fold(
        distinct_df, rank=sum_before(lit(1))
    )
    return materialize(ranked_df.select(axis_col, "rank"))


def _hash_as_double(col_name: str) -> Column:
    return shiftrightunsigned(xxhash64(col_name), 64 - _HASH_BITS).cast("double")
