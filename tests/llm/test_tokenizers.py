"""Test token encoding, decoding and counting against the ``tokenizers`` library."""

import os
import struct
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from crewledger.llm.bpe import decode, encode, split_words
from crewledger.llm.queries import TOKENIZER, token_counts, token_digests
from crewledger.llm.token_counts import count_tokens_per_text, count_tokens
from crewledger.llm.transducer import Transducer
from crewledger.llm.vocabulary import load_vocabulary
from tests.llm.support import (
    collect_by_key,
    documents,
    generate_text,
    collect_dicts,
    load_sample_table,
    add_conflicting_columns,
)
from tests.support import assert_rows, make_df, get_query_plan, get_sample_dir

# Synthetic text fragments that exercise edge cases in the pre-tokenization (word splitting) rules.
FRAGMENTS = [
    *(
        "a",
        "the",
        "ing",
        "S",
        "s",
        "l",
        "é",
        "日本",
        "😀",
        "\U0001e4d0",
        "\u0301",
        "1",
        "23",
        "½",
    ),
    *(" ", "  ", "\n", "\r\n", "\t", "\xa0", "\x85", "\x1c", "\u3000", "\0"),
    *("'", "'ll", "'re", "'s", "!", "...", "<", "|>", "<|end", "<|endoftext|>"),
]
LONG_TEXTS = [
    generate_text(60_000),
    "x" + "a" * 30_001,
    " " * 9001 + "a",
    "ab" * 3001,
    "-" * 20_001,
]


def generate_edge_case_texts():
    rng = Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(1500)
    ]
    return [None, "", *random_texts, *LONG_TEXTS]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(TOKENIZER)


@pytest.fixture(scope="module")
def machine(vocabulary):
    return Transducer(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def encode_token_ids(tokenizer, texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_token_digests_and_counts_match_reference_tokenizer(spark, library):
    rows = load_sample_table("documents")
    expected_digests, expected_counts = [], []
    for row, ids in zip(rows, encode_token_ids(library, [row["text"] for row in rows])):
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        hashes = sha256(packed_ids).hexdigest(), sha256(decoded).hexdigest()
        expected_digests.append((row["doc_id"], len(ids), *hashes))
        expected_counts.append(
            (row["doc_id"], len(row["text"].encode()), len(ids), len(ids) > 512)
        )
    assert_rows(token_digests(spark, get_sample_dir()), expected_digests)
    assert_rows(token_counts(spark, get_sample_dir()), expected_counts)


def test_edge_case_texts_round_trip_across_multiple_blocks(
    vocabulary, library, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    texts = generate_edge_case_texts()
    encoded_df = encode(
        add_conflicting_columns(documents(texts)), vocabulary, block_bytes=1
    )
    rows = sorted(
        tuple(row.values()) for row in collect_dicts(decode(encoded_df, vocabulary))
    )
    assert [ids for _, ids, _ in rows] == encode_token_ids(library, texts)
    assert [text for _, _, text in rows] == [text or "" for text in texts]


def test_counts_tokens_in_edge_case_texts(vocabulary, library):
    texts = generate_edge_case_texts()
    docs_df = add_conflicting_columns(documents(texts))
    counts_df = count_tokens(docs_df, vocabulary)
    assert counts_df.columns == docs_df.columns
    assert collect_by_key(counts_df, "n_tokens") == dict(
        enumerate(map(len, encode_token_ids(library, texts)))
    )


def test_split_words_matches_reference_pre_tokenizer_across_unicode(
    vocabulary, library
):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    texts = [
        "".join(map(chr, code_points[i : i + 4096]))
        for i in range(0, len(code_points), 4096)
    ]
    words_by_doc = collect_by_key(
        documents(texts).withColumn("words", split_words("text", vocabulary)), "words"
    )
    for doc_id, text in enumerate(texts):
        spans = library.pre_tokenizer.pre_tokenize_str(text)
        assert words_by_doc[doc_id] == [text[start:end] for _, (start, end) in spans]


@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)
    ),
    chunk_bytes=st.integers(1, 40),
)
def test_counts_are_independent_of_chunk_boundaries(
    machine, library, texts, chunk_bytes
):
    counts = count_tokens_per_text(machine, pa.array(texts, "binary"), chunk_bytes)
    assert counts.tolist() == list(map(len, encode_token_ids(library, texts)))


def test_counts_are_correct_when_transducer_resets_state_table_mid_text(
    vocabulary, library
):
    text = generate_text(8000).replace(" ", "")
    counts = count_tokens_per_text(
        Transducer(vocabulary, max_states=10), pa.array([text], "binary"), 3
    )
    assert counts.tolist() == [len(encode_token_ids(library, [text])[0])]


def test_handles_null_keys_duplicate_rows_and_invalid_utf8(vocabulary, library):
    rows = [("a", b"twice"), ("a", b"twice"), ("a", b"other"), (None, b"bad \xff")]
    docs_df = make_df("name string, body binary", rows).withColumn(
        "body", col("body").cast("string")
    )
    expected_ids = encode_token_ids(
        library, [body.decode(errors="replace") for _, body in rows]
    )
    encoded_df = encode(docs_df, vocabulary, key="name", text="body")
    stringified_df = encoded_df.withColumn("ids", col("ids").cast("string"))
    assert_rows(
        stringified_df, [(name, str(ids)) for (name, _), ids in zip(rows, expected_ids)]
    )
    counts_df = count_tokens(docs_df, vocabulary, text="body").drop("body")
    assert_rows(
        counts_df, [(name, len(ids)) for (name, _), ids in zip(rows, expected_ids)]
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(vocabulary, library):
    rng = Random(0)
    id_lists = [
        rng.choices(range(limit), k=20) for limit in (256, 51_000) for _ in range(100)
    ]
    ids_df = make_df(
        "doc_id long, ids array<int>", enumerate([*id_lists, [], [None, -5, 64], None])
    )
    expected = [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
        None,
    ]
    assert collect_by_key(decode(ids_df, vocabulary), "text") == dict(
        enumerate(expected)
    )


def test_encode_does_not_shuffle_bucketed_layouts(vocabulary):
    plan = get_query_plan(encode(documents(["some text"]), vocabulary))
    assert "Bucketed: true" in plan and plan.count(") Exchange") == 2


def test_handles_empty_input_and_null_text(vocabulary):
    assert decode(encode(documents([]), vocabulary), vocabulary).count() == 0
    assert count_tokens(documents([]), vocabulary).count() == 0
    assert collect_by_key(
        decode(encode(documents([None]), vocabulary), vocabulary), "text"
    ) == {0: ""}


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")
