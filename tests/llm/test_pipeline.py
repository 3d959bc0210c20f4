from collections import Counter
from hashlib import sha256

from pyspark.sql.functions import concat, lit

import corpus_pipeline
from crewledger.llm.queries import read_table
from crewledger.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_key,
    documents,
    generate_text,
    collect_dicts,
    load_sample_table,
    add_conflicting_columns,
)
from tests.support import collect_multiset, make_df, get_sample_dir


def collect_stage_outputs(spark, docs_df):
    outputs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        assert outputs[-1].dtypes == docs_df.dtypes
        outputs.append(materialize(stage(spark, outputs[-1], get_sample_dir())))
    return outputs[1:]


def assert_tokens_decode_to_mixed_docs(tokens_df, mixed_df):
    texts = (
        (row["doc_id"], (row["text"] or "").encode()) for row in collect_dicts(mixed_df)
    )
    expected_digests = Counter(
        (doc_id, sha256(text).hexdigest()) for doc_id, text in texts
    )
    assert collect_multiset(tokens_df, "doc_id", "decoded_sha256") == expected_digests


def test_each_stage_takes_effect_and_full_run_matches_staged_output(spark):
    outputs = collect_stage_outputs(
        spark, read_table(spark, get_sample_dir(), "documents")
    )
    non_toxic_ids, deduplicated_ids, mixed_ids = (
        [row["doc_id"] for row in collect_dicts(df)] for df in outputs[:3]
    )
    outcome_counts = Counter(
        (row["toxic"], row["doc_id"] in non_toxic_ids)
        for row in load_sample_table("labels")
    )
    assert (
        outcome_counts[1, True] <= 0.1 * outcome_counts[1, False]
        and outcome_counts[0, False] <= 0.02 * outcome_counts[0, True]
    )
    assert (
        set(deduplicated_ids) < set(non_toxic_ids)
        and max(collect_multiset(outputs[1], "text").values()) == 1
    )
    assert (
        set(mixed_ids) < set(deduplicated_ids)
        and 1 < max(Counter(mixed_ids).values()) <= 3
    )
    assert_tokens_decode_to_mixed_docs(outputs[3], outputs[2])
    digest_columns = "doc_id", "ids_sha256"
    assert collect_multiset(
        corpus_pipeline.run(spark, get_sample_dir()), *digest_columns
    ) == collect_multiset(outputs[3], *digest_columns)


def test_all_stages_handle_edge_case_rows(spark):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, generate_text(50), "en", None, 1),
        (3, generate_text(50), "en", None, 1),
        (None, generate_text(60, 1), "en", "a", 1),
        # Repeat a short text: this many random words would include some that are toxic in the sample data.
        (4, f"{generate_text(50, 2)} " * 1000, "en", "b", 1),
    ]
    non_toxic_df, deduplicated_df, mixed_df, tokens_df = collect_stage_outputs(
        spark, add_conflicting_columns(make_df(DOCUMENT_SCHEMA, rows))
    )
    assert non_toxic_df.count() == len(rows)
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        [(1,), (3,), (None,), (4,)]
    )
    assert collect_multiset(mixed_df, "doc_id") >= Counter(
        {(1,): 3, (3,): 3, (None,): 3}
    )
    assert_tokens_decode_to_mixed_docs(tokens_df, mixed_df)


def test_handles_invalid_utf8_in_training_scoring_and_encoding(spark, tmp_path):
    # Simulate corruption by appending a byte that is never valid in UTF-8 to every text.
    corrupted_text = concat("text", lit(b" \xff").cast("string"))
    docs_df = read_table(spark, get_sample_dir(), "documents").withColumn(
        "text", corrupted_text
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    read_table(spark, get_sample_dir(), "labels").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    digests = collect_by_key(
        corpus_pipeline.run(spark, str(tmp_path)), "decoded_sha256"
    )
    expected_texts = {
        row["doc_id"]: f"{row['text']} \ufffd".encode()
        for row in load_sample_table("documents")
    }
    assert digests and digests == {
        doc_id: sha256(expected_texts[doc_id]).hexdigest() for doc_id in digests
    }
    toxic_ids = {row["doc_id"] for row in load_sample_table("labels") if row["toxic"]}
    assert len(toxic_ids & digests.keys()) <= 0.1 * len(toxic_ids)


def test_handles_empty_input(spark, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    make_df("doc_id long, toxic int", []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
