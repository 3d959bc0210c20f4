"""Mix sources to target weights using pivotal sampling (dependent rounding).

A source with a sampling rate of 1.4 gets one copy of every document, and a second with
probability 0.4. Independent sampling would miss the target by a margin that grows with the source.
Pivotal sampling instead pairs two undecided documents and randomly transfers probability, weighted
by word count, between them until one reaches 0 or 1 (Deville and Tillé, 1998). Every document keeps
its inclusion probability, and the source ends up within one document of its target.

The pairings form a tree. Each node resolves all but one of its documents and passes that one to
its parent, so a source of any size can be distributed across many tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from crewledger.llm.tasks import prepare_executors
from crewledger.operators.joins import lookup_join
from crewledger.sources.scratch import materialize, materialize_partitioned

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DOC_HASH_COLUMNS = ["key_hash", "ticket"]


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling parameters and input column names for a data mixture.

    ``weights`` maps sources to weights; unlisted sources get weight 0. A sequence is assigned
    round-robin to the sources in ascending order, nulls last. The mixture's target size is
    ``share`` times the corpus word count. No source is repeated more than ``max_repeats`` times;
    any shortfall is redistributed to the other sources by weight, or dropped if none has capacity.
    ``fan_in`` is the number of documents per node of the sampling tree.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    fan_in: int = 1024
    key: str = "doc_id"
    text: str = "text"
    source: str = "source"

    def __post_init__(self) -> None:
        if self.fan_in < 2 or not self.weights:
            raise ValueError("a mixture needs weights, and a fan-in of at least 2")


def plan_mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each row's key, source, ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes and targets are word counts over whole texts; a null text counts as 0. Sampling depends
    only on the rows and the seed, not on row order or partitioning. Null sources and keys are
    treated as ordinary values. Each input row produces one output row, and rows with the same key,
    source and text are sampled together. Documents with no words are sampled independently at
    their source's rate, which is 0 for a source with no words. Empty input produces an empty plan.
    """
    sizes_df, targets_df, copies_df = _sample_documents(docs, config)
    plan_df = lookup_join(
        lookup_join(sizes_df, copies_df, _DOC_HASH_COLUMNS),
        targets_df,
        ["source"],
        nulls_match=True,
    )
    return plan_df.select(
        col("key").alias(config.key),
        col("source").alias(config.source),
        *("size", "source_size", "target", "copies"),
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the input rows with all columns, each repeated ``copies`` times per ``plan_mix``."""
    _, _, copies_df = _sample_documents(docs, config)
    hashed_df = docs.select(struct("*").alias("row"), *_doc_hashes(config))
    sampled_df = lookup_join(
        hashed_df, copies_df.filter(col("copies") > 0), _DOC_HASH_COLUMNS, "inner"
    )
    return sampled_df.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )


def compute_source_targets(sources_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add ``number`` and ``target`` to a DataFrame with one ``source_size`` row per ``source``.

    Uses water-filling: redistributing the excess until none remains yields
    ``min(cap, level * weight)`` for one common level. Sources saturate in order of cap / weight.
    Each candidate count of saturated sources gives a lower bound on the true level, so the true
    level is the maximum over all candidates.
    """
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weighted_df = sources_df.withColumn("number", source_index).withColumn(
        "weight", _source_weight(config)
    )
    cap = col("source_size") * config.max_repeats
    weight = col("weight")
    saturation_order = Window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "number"
    )
    preceding_rows = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = config.share * F.sum("source_size").over(all_rows)
    remaining_words -= zeroifnull(F.sum(cap).over(preceding_rows))
    remaining_weight = F.sum(weight).over(all_rows) - zeroifnull(
        F.sum(weight).over(preceding_rows)
    )
    levels_df = weighted_df.withColumn(
        "level", when(weight > 0, remaining_words / remaining_weight)
    )
    target = least(cap, weight * zeroifnull(F.max("level").over(all_rows)))
    return levels_df.withColumn("target", target).drop("weight", "level")


def _source_weight(config: MixtureConfig) -> Column:
    weights = config.weights
    if not isinstance(weights, Mapping):
        return lit(list(map(float, weights)))[col("number") % len(weights)]
    weight_cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*weight_cases, lit(0.0))


def _doc_hashes(config: MixtureConfig) -> list[Column]:
    """Return two hash columns that identify a document. The second also selects its leaf node."""
    hash_inputs = config.key, isnull(config.source), config.source, config.text
    seeded_hash = xxhash64(lit(config.seed), *hash_inputs)
    return [xxhash64(config.key).alias("key_hash"), seeded_hash.alias("ticket")]


def _sample_documents(
    docs: DataFrame, config: MixtureConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row word counts, per-source targets and per-document copy counts."""
    sizes_df = materialize(
        docs.select(
            col(config.key).alias("key"),
            col(config.source).alias("source"),
            zeroifnull(regexp_count(config.text, lit(_WORD_PATTERN)))
            .cast("long")
            .alias("size"),
            *_doc_hashes(config),
        )
    )
    source_aggs = F.sum("size").alias("source_size"), count("*").alias("rows")
    targets_df = materialize(
        compute_source_targets(sizes_df.groupBy("source").agg(*source_aggs), config)
    )
    unique_docs_df = sizes_df.groupBy(*_DOC_HASH_COLUMNS, "source").agg(
        F.sum("size").alias("size")
    )
    sampling_rate = zeroifnull(try_divide("target", "source_size"))
    num_leaves = ceil(col("rows") / config.fan_in)
    candidates_df = lookup_join(
        unique_docs_df, targets_df, ["source"], nulls_match=True
    ).select(
        *_DOC_HASH_COLUMNS,
        "size",
        "number",
        pmod("ticket", num_leaves).alias("node"),
        num_leaves.alias("nodes"),
        floor(sampling_rate).alias("copies"),
        (sampling_rate - floor(sampling_rate)).alias("chance"),
    )
    return sizes_df, targets_df, _sample_by_tree_level(candidates_df, config.fan_in)


def _sample_by_tree_level(candidates_df: DataFrame, fan_in: int) -> DataFrame:
    """Run pivotal sampling on the trees of all sources, one level at a time."""
    prepare_executors(candidates_df.sparkSession)
    is_undecided = (col("chance") > 0) & (col("chance") < 1)
    copies = (col("copies") + col("chance")).cast("long").alias("copies")
    parent_columns = {
        "node": floor(col("node") / fan_in),
        "nodes": ceil(col("nodes") / fan_in),
    }
    resolved_dfs, partition_values = [], {"true"}
    while "true" in partition_values:
        sampled_df = candidates_df.groupBy("number", "node").applyInArrow(
            _sample_tree_node, candidates_df.schema
        )
        level_df, partition_values = materialize_partitioned(
            sampled_df.withColumn("open", is_undecided), "open"
        )
        resolved_dfs.append(
            level_df.filter(~col("open")).select(*_DOC_HASH_COLUMNS, copies)
        )
        candidates_df = level_df.filter("open").drop("open").withColumns(parent_columns)
    return reduce(DataFrame.union, resolved_dfs)


def _sample_tree_node(node: pa.Table) -> pa.Table:
    """Round a node's probabilities to 0 or 1, leaving at most one for the parent node to resolve.

    Documents are processed longest first, so the last undecided one, which determines the source's
    rounding error, tends to be short.
    """
    node = node.sort_by(
        [("size", "descending"), *((name, "ascending") for name in _DOC_HASH_COLUMNS)]
    )
    sizes = node["size"].to_pylist()
    probs = node["chance"].to_pylist()
    nodes_in_level = node["nodes"][0].as_py()
    rng = np.random.default_rng([node["ticket"][0].as_py() % 2**64, nodes_in_level])
    pivot = None
    for i, draw in enumerate(rng.random(len(sizes))):
        if sizes[i] == 0 or probs[i] == 0:
            probs[i] = float(draw < probs[i])
        elif pivot is None:
            pivot = i
        else:
            updated_probs = _pivotal_step(
                sizes[pivot], probs[pivot], sizes[i], probs[i], draw
            )
            probs[pivot], probs[i] = updated_probs
            pivot = next((j for j in (pivot, i) if 0 < probs[j] < 1), None)
    if pivot is not None and nodes_in_level == 1:
        probs[pivot] = float(rng.random() < probs[pivot])
    return node.drop_columns("chance").append_column(
        "chance", pa.array(probs, "float64")
    )


def _pivotal_step(
    size_a: int, prob_a: float, size_b: int, prob_b: float, draw: float
) -> tuple[float, float]:
    """Update two probabilities so that one is 0 or 1, preserving the total expected word count."""
    expected_words = size_a * prob_a + size_b * prob_b

    def allocate_in_order(first_size: int, second_size: int) -> tuple[float, float]:
        return min(expected_words / first_size, 1.0), min(
            max(expected_words - first_size, 0.0) / second_size, 1.0
        )

    a_first = allocate_in_order(size_a, size_b)
    b_first = allocate_in_order(size_b, size_a)[::-1]
    return (
        a_first if draw * (a_first[0] - b_first[0]) < prob_a - b_first[0] else b_first
    )
