"""Tests for the toxicity classifier. The offensive sentences here are synthetic test data."""

from collections import Counter
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from crewledger.llm.queries import toxicity_scores
from crewledger.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from crewledger.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    extract_features,
    extract_terms,
)
from tests.llm.support import (
    collect_by_key,
    documents,
    generate_text,
    collect_dicts,
    load_sample_table,
    add_conflicting_columns,
)
from tests.support import assert_rows, collect_multiset, make_df, get_sample_dir

LABEL_SCHEMA = "doc_id long, toxic int"


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model():
    texts = [
        generate_text(40, i) + " zorgle Zorgle!" * (i % 4 == 0) for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    edge_case_labels = [(0, 1), (400, 0), (401, None), (None, 1), (999, 1)]
    return fit_toxicity(
        add_conflicting_columns(documents([*texts, None, ""])),
        add_conflicting_columns(make_df(LABEL_SCHEMA, labels + edge_case_labels)),
        trees=3,
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    labels = {row["doc_id"]: row for row in load_sample_table("labels", "sf0.1")}
    rows = collect_dicts(toxicity_scores(spark, get_sample_dir("sf0.1")))
    assert len(rows) == len(load_sample_table("documents", "sf0.1"))
    for row in rows:
        assert row["held_out"] == is_held_out(row["doc_id"])
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    scores = np.array([row["score"] for row in held_out_rows])
    y_true = np.array([labels[row["doc_id"]]["toxic"] == 1 for row in held_out_rows])
    y_pred = scores >= 0.5
    assert y_true[y_pred].mean() >= 0.95 and y_pred[y_true].mean() >= 0.9
    # Some low-quality documents are labelled toxic even though no offensive words remain in them.
    is_prose = np.array(
        [labels[row["doc_id"]]["quality"] == 1 for row in held_out_rows]
    )
    assert y_pred[y_true & is_prose].mean() >= 0.98
    assert np.mean((scores - y_true) ** 2) < 0.01


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path):
    docs = load_sample_table("documents")
    labels = load_sample_table("labels")
    for row in docs:
        row.update(lang="xx", source="xx")
    for row in labels:
        row["toxic"] ^= is_held_out(row["doc_id"])
    pq.write_table(pa.Table.from_pylist(docs[::-1]), tmp_path / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    assert collect_multiset(toxicity_scores(spark, str(tmp_path))) == collect_multiset(
        toxicity_scores(spark, get_sample_dir())
    )


def test_extracts_expected_features():
    weights = np.array([[0.9, 0.0], [0.5, 0.0]])
    lexicon = Lexicon(pa.array(["zorgle", "5 zorgl"]), weights, insults=("idiot",))
    texts = pa.array(
        ["YOU are an 1d10t!! zorgles", "you", "zorgle a", "zorgle a", None, " "]
    )
    feature_matrix = extract_features(texts, lexicon, np.array([0, 0, 0, 1, 0, 0]))
    nonzero_features = [
        {name: value for name, value in zip(FEATURES, row) if value}
        for row in feature_matrix
    ]
    assert nonzero_features[0] == approx(
        {
            "offence_density": (1 + 0.5**4) / 105,
            "insult_density": 1 / 5,
            "stem_density": 0.5 / 5,
            "strongest_stem": 0.5,
            "second_person_density": 1 / 5,
            "second_person_proximity": 1 / 3,
            "capitals_rate": 1 / 5,
            "punctuation_rate": 2 / 5,
            "exclamation_rate": 2 / 5,
            "obfuscation_rate": 1 / 5,
            "words": 5,
        }
    )
    assert (
        nonzero_features[2]["strong_word_density"] == 0.5
        and "second_person_proximity" not in nonzero_features[2]
    )
    assert nonzero_features[3:] == [{"words": 2}, {"words": 1}, {"words": 1}]


def test_only_learned_or_configured_words_are_offensive(model):
    def get_offence_density(lexicon):
        (row,) = extract_features(pa.array(["Idiot!"]), lexicon, np.array([0]))
        return row[FEATURES.index("offence_density")]

    docs_df = documents([generate_text(10, i) for i in range(20)])
    labels_df = make_df(LABEL_SCHEMA, [(i, i % 2) for i in range(20)])
    model_with_insults = fit_toxicity(docs_df, labels_df, insults=["IDIOT"], trees=1)
    assert (
        get_offence_density(model.lexicon)
        == 0
        < get_offence_density(model_with_insults.lexicon)
    )


def test_learns_all_predictive_terms_in_large_vocabulary():
    toxic_words = [
        "".join(letters)
        for letters in product("cfhjqtvwxz", "cfh", *["cfhjqtvwxz"] * 3)
    ]
    docs_df = documents(
        " ".join([generate_text(10, i), *toxic_words * (i % 4 == 0)]) for i in range(20)
    )
    labels_df = make_df(LABEL_SCHEMA, [(i, int(i % 4 == 0)) for i in range(20)])
    lexicon = fit_toxicity(docs_df, labels_df, trees=1).lexicon
    feature_matrix = extract_features(
        pa.array(toxic_words), lexicon, np.full(len(toxic_words), -1)
    )
    assert (
        np.count_nonzero(feature_matrix[:, FEATURES.index("strongest_word")])
        == len(toxic_words)
        == 30_000
    )


def test_counts_each_stem_once_per_distinct_word():
    terms, null_text_terms = extract_terms(
        pa.array(["Zorgle zorgle! z0rgle zorgy ...", None])
    ).to_pylist()
    stem_counts = {"3 zor": 2, "4 zorg": 2, "5 zorgl": 1, "5 zorgy": 1}
    assert (
        Counter(terms) == {"zorgle": 1, "zorgy": 1, **stem_counts}
        and null_text_terms == []
    )


def test_scores_edge_case_rows_and_detects_obfuscated_words(model):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, generate_text(100_000)),
        (4, generate_text(40)),
        (4, generate_text(40)),
    ]
    long_toxic_text = f"{generate_text(40)} zorgle zorgle! " * 2000
    toxic_rows = [
        (None, f"{generate_text(40, 7)} z0rgle z.o.r.g.l.e!"),
        (5, long_toxic_text),
    ]
    docs_df = add_conflicting_columns(
        make_df("doc_id long, text string", clean_rows + toxic_rows)
    )
    scored_df = score_toxicity(docs_df, model)
    non_toxic_df = drop_toxic(docs_df, model)
    assert scored_df.columns == non_toxic_df.columns == docs_df.columns
    expected_predictions = [
        (row[0], row in toxic_rows) for row in clean_rows + toxic_rows
    ]
    assert_rows(scored_df.selectExpr("doc_id", "score >= 0.5"), expected_predictions)
    assert_rows(non_toxic_df.select("doc_id", "text"), clean_rows)
    assert score_toxicity(documents([]), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(0, 0)], 0.0), ([(0, 1), (1, 1)], 1.0)]
)
def test_predicts_constant_score_with_fewer_than_two_classes(labels, score):
    docs_df = documents(["one", "two"])
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_df(LABEL_SCHEMA, labels))
    )
    assert collect_by_key(scored_df, "score") == {0: score, 1: score}
