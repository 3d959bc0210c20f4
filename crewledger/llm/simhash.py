"""Near-duplicate detection with SimHash, using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes.
The index maps each byte position and value to a posting list of fingerprints. Pairs in the same
list are filtered by their number of matching bytes before the exact Hamming distance is computed.
Pairs are never shuffled: each task emits only the edges needed to connect the matches it found.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from crewledger.llm.tasks import sizes_to_offsets, slice_by_size, prepare_executors
from crewledger.operators.components import connected_components
from crewledger.operators.joins import lookup_join
from crewledger.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
POSTING_LIST_LENGTH = 2048

_SEED = 42
_FINGERPRINT_BYTES = 8
_SHINGLE_BATCH_SIZE = 1 << 15
_POSTING_BATCH_SIZE = 1 << 14


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, 64-bit ``fingerprint`` and ``component_id`` (its group's minimum key).

    Texts are linked if their fingerprints differ in at most ``max_distance`` bits. The output has
    one row per input row, including duplicates, and is empty for empty input. Texts are never
    truncated. Null texts and texts without words have fingerprint 0 and are linked like any other.
    ``component_id`` is null only if every key in the group is null.
    """
    members_df = _assign_components(docs, shingle_words, max_distance, key, text)
    component_ids_df = members_df.groupBy("component").agg(
        F.min("key").alias("component_id")
    )
    labeled_df = lookup_join(members_df, component_ids_df, ["component"])
    return labeled_df.select(col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each ``near_duplicate_groups`` group, with all columns.

    Exactly one row per group is kept, even if the group has duplicate rows or keys. Null texts and
    texts without words form a single group.
    """
    row_id = struct("key_hash", "text_hash")
    representatives_df = (
        _assign_components(docs, shingle_words, max_distance, key, text)
        .groupBy("component")
        .agg(min_by(row_id, struct(isnull("key"), "key", "text_hash")).alias("keeper"))
        .select("keeper.*")
    )
    return (
        docs.select(struct("*").alias("row"), *_row_hashes(key, text))
        .dropDuplicates(representatives_df.columns)
        .join(representatives_df, representatives_df.columns)
        .select("row.*")
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    list_length: int = POSTING_LIST_LENGTH,
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect all fingerprints within ``max_distance``.

    ``list_length`` affects performance only, never connectivity. If the average posting list would
    exceed half of it, the index is keyed on several byte positions at once. A list that is still
    longer than ``list_length`` is split into buckets, and each bucket pair is searched separately.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError("a shared byte is only guaranteed for distances from 0 to 7")
    prepare_executors(fingerprints_df.sparkSession)
    distinct_df = materialize(fingerprints_df.select("fingerprint").distinct())
    masks = _index_masks(distinct_df.count(), max_distance, list_length)
    postings_df = distinct_df.withColumn(
        "mask", explode(lit(masks).cast("array<long>"))
    )
    postings_df = postings_df.withColumn(
        "bytes", col("fingerprint").bitwiseAND(col("mask"))
    )
    skewed_keys_df = (
        postings_df.groupBy("mask", "bytes")
        .agg(ceil(count("*") / list_length).alias("parts"))
        .filter(col("parts") > 1)
    )
    num_buckets = coalesce("parts", lit(1))
    bucket = pmod(xxhash64("fingerprint"), num_buckets)
    posting_lists_df = (
        lookup_join(postings_df, materialize(skewed_keys_df), ["mask", "bytes"])
        .withColumn("partner", explode(sequence(lit(0), num_buckets - 1)))
        .groupBy("mask", "bytes", least(bucket, "partner"), greatest(bucket, "partner"))
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
    )
    search_fn = partial(_search_posting_lists, max_distance=max_distance)
    return posting_lists_df.select("members").mapInArrow(
        search_fn, "one long, other long"
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased, and joined by spaces into shingles.
    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, key: str, text: str
) -> DataFrame:
    """Return each row's key, hashes, fingerprint and ``component`` (a representative fingerprint)."""

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(value.as_py() or b"", shingle_words) for value in texts],
            "int64",
        )

    prepare_executors(docs.sparkSession)
    fingerprint_col = fingerprint_udf(col(text).cast("binary")).alias("fingerprint")
    hashed_df = materialize(
        docs.select(col(key).alias("key"), fingerprint_col, *_row_hashes(key, text))
    )
    components_df = connected_components(
        find_near_duplicate_edges(hashed_df, max_distance), "one", "other"
    )
    joined_df = lookup_join(
        hashed_df, components_df.toDF("fingerprint", "component"), ["fingerprint"]
    )
    return joined_df.withColumn("component", coalesce("component", "fingerprint"))


def _row_hashes(key: str, text: str) -> list[Column]:
    return [xxhash64(key).alias("key_hash"), xxhash64(text).alias("text_hash")]


def _index_masks(
    num_fingerprints: int, max_distance: int, list_length: int
) -> list[int]:
    """Return a bit mask for each combination of byte positions used as an index key.

    A near-duplicate pair differs in at most ``max_distance`` bytes, so it matches in at least
    ``key_bytes`` of the first ``max_distance + key_bytes``. Later positions need no indexing.
    """
    key_bytes = 1
    while (
        num_fingerprints / 256**key_bytes > list_length / 2
        and key_bytes < _FINGERPRINT_BYTES - max_distance
    ):
        key_bytes += 1
    return [
        int.from_bytes(
            [0xFF * (i in positions) for i in range(_FINGERPRINT_BYTES)],
            "little",
            signed=True,
        )
        for positions in combinations(range(max_distance + key_bytes), key_bytes)
    ]


def _search_posting_lists(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        posting_lists = batch["members"].take(
            np.argsort(-batch["members"].value_lengths().to_numpy())
        )
        lengths = posting_lists.value_lengths().to_numpy()
        for list_slice in slice_by_size(lengths, _POSTING_BATCH_SIZE):
            members = posting_lists[list_slice].flatten().to_numpy()
            edges = _spanning_forest_edges(
                members, _find_close_pairs(members, lengths[list_slice], max_distance)
            )
            yield pa.record_batch([edges[:, 0], edges[:, 1]], ["one", "other"])


def _find_close_pairs(
    members: np.ndarray, lengths: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs within ``max_distance``, grouped by the gap between the indices.

    ``members`` holds the concatenated posting lists, longest first. Pairs that cross a list
    boundary are not excluded, since they go through the same distance checks.
    """
    offsets = sizes_to_offsets(lengths)
    for gap in range(1, lengths[0]):
        end = offsets[np.count_nonzero(lengths > gap)]
        diff_bits = members[: end - gap] ^ members[gap:end]
        matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(matching_bytes >= _FINGERPRINT_BYTES - max_distance)
        distances = np.bitwise_count(diff_bits[candidates].view(np.uint64))
        if len(matches := candidates[distances <= max_distance]):
            yield matches, matches + gap


def _spanning_forest_edges(
    members: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return only the fingerprint pairs that merge two components, using union-find."""
    fingerprints, node_ids = np.unique(members, return_inverse=True)
    parent = np.arange(len(fingerprints))
    edges = []

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in pairs:
        is_disjoint = parent[node_ids[left]] != parent[node_ids[right]]
        for edge in zip(node_ids[left[is_disjoint]], node_ids[right[is_disjoint]]):
            min_root, max_root = sorted(map(find_root, edge))
            if min_root != max_root:
                parent[max_root] = min_root
                edges.append(edge)
        while is_disjoint.any() and (parent != (grandparent := parent[parent])).any():
            parent = grandparent
    return fingerprints[np.array(edges, np.int64).reshape(-1, 2)]
