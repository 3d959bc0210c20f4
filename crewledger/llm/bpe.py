"""Byte-level BPE that encodes each distinct word of a corpus once.

1. Spark splits the texts into words. Each task dictionary-encodes the words in a block of
   documents, so a document becomes a sequence of dictionary indices (slots), called its layout.
2. Each block's distinct words are hash-partitioned into buckets and sent as requests. A bucket
   encodes each word once, caches the result, and responds to every block with its token ids.
3. The responses are cogrouped with the layouts by block, and the ids are looked up by slot.

Even the most frequent word is shuffled only once per block. Layouts are stored bucketed by block,
so neither they nor the texts are ever shuffled.
"""

from array import array
from collections.abc import Iterator
from functools import cache, partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    regexp_extract_all,
)
from pyspark.sql.types import StructType
from zstandard import compress, decompress

from crewledger.llm.tasks import (
    coalesce_batches,
    sizes_to_offsets,
    slice_by_size,
    prepare_executors,
)
from crewledger.llm.vocabulary import (
    CONTRACTIONS,
    CharClass,
    Vocabulary,
    ranges_of_kinds,
)
from crewledger.session import get_shuffle_partitions
from crewledger.sources.scratch import materialize_bucketed

BLOCK_BYTES = 64 << 20

_MAX_ITEMS_PER_BATCH = 1 << 19
# Safe delimiters: 0xFF never occurs in UTF-8, and -1 is never a token id.
_WORD_SEPARATOR = b"\xff"
_IDS_TERMINATOR = -1
_RESPONSE_SCHEMA = "block long, slots binary, ids binary"


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's key and the token ``ids`` of its full text.

    The ids match the ``tokenizers`` library without added special tokens: a special token's string
    within a text is encoded as that token. Each input row produces one output row, even with null
    keys or duplicate rows. Null and empty texts have no ids, invalid UTF-8 is replaced with U+FFFD,
    and empty input produces empty output. ``block_bytes`` limits the size of the words that a task
    holds in memory at once.
    """
    spark = docs.sparkSession
    prepare_executors(spark)
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)
    words = docs.select(
        col(key).alias("key"), split_words(text, vocabulary).alias("words")
    )

    def schema_with_key(ddl: str) -> StructType:
        return StructType.fromDDL(ddl).add("key", words.schema["key"].dataType)

    def encode_bucket(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_requests(requests, broadcast_vocabulary.value)

    index_fn = partial(
        _index_blocks, buckets=get_shuffle_partitions(spark), block_bytes=block_bytes
    )
    schema = schema_with_key(
        "block long, layout binary, bucket long, slots binary, words binary"
    )
    blocks = materialize_bucketed(words.mapInArrow(index_fn, schema), "block")
    layouts = blocks.filter(isnull("bucket")).select("block", "key", "layout")
    requests = blocks.filter(isnotnull("bucket")).select(
        "bucket", "block", "slots", "words"
    )
    responses = requests.groupBy("bucket").applyInArrow(encode_bucket, _RESPONSE_SCHEMA)
    cogrouped = layouts.groupBy("block").cogroup(responses.groupBy("block"))
    encoded = cogrouped.applyInArrow(
        _assemble_token_ids, schema_with_key("ids array<int>")
    )
    return encoded.select(col("key").alias(key), "ids")


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Add a column with the text decoded from each row's token ids, including special tokens.

    The ids are looked up in a broadcast id-to-piece table, whose size is fixed by the vocabulary.
    The lookup runs on whole Arrow batches, so tokens keep their order and are never exploded into
    rows. Null and unknown ids are skipped, a null list decodes to null, and invalid UTF-8 is
    replaced with U+FFFD. Each input row produces one output row.
    """
    prepare_executors(df.sparkSession)
    pieces = df.sparkSession.sparkContext.broadcast(pa.array([*vocabulary.pieces, b""]))

    @arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = (
            text_bytes.as_py().decode(errors="replace")
            for chunk in slice_by_size(lengths, _MAX_ITEMS_PER_BATCH)
            for text_bytes in _decode_ids(
                id_lists[chunk].flatten(), lengths[chunk], pieces.value
            )
        )
        return pc.if_else(id_lists.is_valid(), pa.array(texts, "string"), None)

    return df.withColumn(text, decode_batch(ids))


def split_words(text: str, vocabulary: Vocabulary) -> Column:
    """Pre-tokenize a text column into words and special tokens. BPE merges only within a word.

    A word is a contraction, a run of letters, digits or other symbols with an optional leading
    space, or whitespace. Characters newer than the JVM's Unicode version are matched by explicit
    code point ranges.
    """

    def extend_char_class(base_pattern: str, char_class: CharClass) -> str:
        ranges = "".join(
            f"{first}-{last}" for first, last in ranges_of_kinds()[char_class]
        )
        return rf"{base_pattern}[\p{{Cn}}&&[{ranges}]]"

    letter = extend_char_class(r"\p{L}", CharClass.LETTER)
    number = extend_char_class(r"\p{N}", CharClass.NUMBER)
    space = r"\p{IsWhite_Space}"
    escaped_specials = (
        "".join(rf"\x{{{ord(character):x}}}" for character in token.decode())
        for token in vocabulary.specials
    )
    special = "|".join(escaped_specials) or "(?!)"
    alternatives = [
        f" ?+[{letter}]+",
        special,
        *CONTRACTIONS,
        f" ?+[{number}]+",
        f" ?+(?:(?!{special})[^{space}{letter}{number}])++",
        rf"{space}+(?={space}|{special}|\z)",
        space,
    ]
    valid_text = make_valid_utf8(coalesce(col(text), lit("")))
    return regexp_extract_all(valid_text, lit("|".join(alternatives)), 0)


def _index_blocks(
    batches: Iterator[pa.RecordBatch], buckets: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """For each block, yield a layout row per document and a request row per non-empty bucket."""
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, docs in enumerate(
        coalesce_batches(batches, block_bytes), first_block_id
    ):
        words = pc.list_flatten(docs["words"]).dictionary_encode().combine_chunks()
        slots = words.indices.to_numpy()
        offsets = sizes_to_offsets(pc.list_value_length(docs["words"]).to_numpy())
        layout_bytes = [
            slots[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
        ]
        layouts = pa.table(
            {"layout": pa.array(layout_bytes, "binary"), "key": docs["key"]}
        )
        requests = _build_requests(words.dictionary, buckets)
        rows = pa.concat_tables([layouts, requests], promote_options="default")
        rows = rows.append_column("block", pa.repeat(block_id, rows.num_rows))
        yield from rows.select(
            ["block", "layout", *requests.column_names, "key"]
        ).to_batches()


def _build_requests(distinct_words: pa.Array, buckets: int) -> pa.Table:
    """Group a block's words by hash bucket, compressing the words and their delta-encoded slots."""
    words = distinct_words.cast("binary").to_numpy(zero_copy_only=False)
    bucket_ids = np.fromiter(map(crc32, words), np.int64) % buckets
    order = np.argsort(bucket_ids, kind="stable")
    used_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    slots_by_bucket = np.split(order, starts)[1:]
    deltas = (
        np.diff(slots, prepend=0).astype(np.int32).tobytes()
        for slots in slots_by_bucket
    )
    joined_words = (_WORD_SEPARATOR.join(words[slots]) for slots in slots_by_bucket)
    return pa.table(
        {
            "bucket": used_buckets,
            "slots": pa.array(map(compress, deltas), "binary"),
            "words": pa.array(map(compress, joined_words), "binary"),
        }
    )


def _encode_requests(
    requests: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Encode the words in one bucket's requests as token ids."""
    # A reused worker may have processed a block earlier, and Arrow's pool retains freed memory.
    pa.default_memory_pool().release_unused()

    @cache
    def encode_word(word: bytes) -> bytes:
        special_id = vocabulary.specials.get(word)
        ids = vocabulary.merge(word) if special_id is None else [special_id]
        return array("i", [*ids, _IDS_TERMINATOR]).tobytes()

    for batch in requests:
        word_lists = (
            decompress(words.as_py()).split(_WORD_SEPARATOR) for words in batch["words"]
        )
        responses = [
            compress(b"".join(map(encode_word, words))) for words in word_lists
        ]
        yield batch.select(["block", "slots"]).append_column(
            "ids", pa.array(responses, "binary")
        )


def _assemble_token_ids(layouts: pa.Table, answers: pa.Table) -> pa.Table:
    """Build the token ids of each document in a block by looking up the slots in its layout."""
    ids_by_slot = _ids_by_slot(answers)
    lengths = pc.binary_length(layouts["layout"]).to_numpy() // 4
    id_chunks = []
    for chunk in slice_by_size(lengths, _MAX_ITEMS_PER_BATCH):
        slots = np.frombuffer(b"".join(layouts["layout"][chunk].to_pylist()), np.int32)
        ids_per_word = ids_by_slot.take(slots)
        doc_offsets = ids_per_word.offsets.take(sizes_to_offsets(lengths[chunk]))
        id_chunks.append(pa.ListArray.from_arrays(doc_offsets, ids_per_word.values))
    return pa.table({"ids": pa.chunked_array(id_chunks), "key": layouts["key"]})


def _ids_by_slot(answers: pa.Table) -> pa.ListArray:
    def decompress_column(name: str) -> list[np.ndarray]:
        payloads = answers[name].to_pylist() or [compress(b"")]
        return [np.frombuffer(decompress(payload), np.int32) for payload in payloads]

    slots = np.concatenate([deltas.cumsum() for deltas in decompress_column("slots")])
    ids = np.concatenate(decompress_column("ids"))
    lengths = np.diff(np.flatnonzero(ids == _IDS_TERMINATOR), prepend=-1) - 1
    id_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(lengths), ids[ids != _IDS_TERMINATOR]
    )
    return id_lists.take(np.argsort(slots))


def _decode_ids(ids: pa.Array, lengths: np.ndarray, pieces: pa.Array) -> pa.Array:
    """Decode each id list to bytes. Ids index ``pieces``; invalid ids use its empty last entry."""
    indices = ids.fill_null(-1).to_numpy()
    matched = pieces.take(
        np.where((indices >= 0) & (indices < len(pieces)), indices, len(pieces) - 1)
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(sizes_to_offsets(lengths), matched), b""
    )
