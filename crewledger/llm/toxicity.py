"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The lexicon is learned from the labeled texts, in any language. Featurizing a text with a lexicon
learned from it would leak its label and overstate its toxicity, so the examples are split into
folds and each uses a lexicon variant built from the other folds. One fold is held out from tree
training and used for calibration. Scoring is a single pass without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    when,
    xxhash64,
)

from crewledger.llm.tasks import slice_by_size, prepare_executors
from crewledger.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    extract_features,
    extract_terms,
)
from crewledger.sources.scratch import materialize

THRESHOLD = 0.5
MAX_EXAMPLES = 20_000

_NUM_FOLDS = 5
_CALIBRATION_FOLD = 0
# Index of the lexicon variant built from all folds.
_FULL_LEXICON_VARIANT = _NUM_FOLDS
# A term's weight is the toxic fraction of its occurrences, smoothed with this many non-toxic ones.
_SMOOTHING_COUNT = 2
_GBT_PARAMS = {
    "maxDepth": 3,
    "minInstancesPerNode": 10,
    "stepSize": 0.3,
    "maxBins": 128,
    "seed": 0,
}
_EXAMPLES_PER_TASK = 10_000
_MAX_BATCH_TEXT_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Model returned by ``fit_toxicity``. If ``trees`` is None, every text scores ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    insults: Sequence[str] = (),
    trees: int = 12,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the documents that ``labels`` marks as 1 (toxic) or 0.

    At most ``max_examples`` documents are sampled by key hash, and the lexicon keeps every term
    that is predictive of toxicity. Null keys and labels are skipped, and null texts are treated as
    empty. Identical texts are deduplicated into one example, which is toxic if any of its labels
    is. If either class is missing, for example when an input is empty, the model is a constant.

    ``insults`` are words that count as offensive regardless of the labels. They help when there
    are too few labels to learn every such word.
    """
    prepare_executors(docs.sparkSession)
    examples_df = _select_training_examples(
        docs, labels, max_examples, key, text, label
    )
    is_training = col("fold") != _CALIBRATION_FOLD
    num_examples, base_rate, train_toxic_rate = examples_df.agg(
        count("*"), avg("label"), avg(when(is_training, col("label")))
    ).first()
    if train_toxic_rate in (None, 0, 1):
        return ToxicityModel(base_rate or 0.0)

    learned_lexicon = _learn_lexicon(examples_df, base_rate)
    lexicon = learned_lexicon._replace(insults=tuple(map(str.lower, insults)))
    features_col = _feature_vector(examples_df, lexicon, "text", col("fold"))
    features_df = materialize(
        examples_df.select("digest", "fold", "label", features_col)
    )
    # Deterministic partitioning and row order make the trees independent of the input partitioning.
    num_partitions = num_examples // _EXAMPLES_PER_TASK + 1
    train_df = (
        features_df.filter(is_training)
        .repartitionById(num_partitions, pmod(F.hash("digest"), lit(num_partitions)))
        .sortWithinPartitions("digest")
    )
    gbt_model = GBTClassifier(maxIter=trees, **_GBT_PARAMS).fit(train_df)
    holdout_df = _with_raw_score(features_df.filter(~is_training), gbt_model).select(
        "raw", "label"
    )
    # A few points on y = x act as a prior, preserving the raw score where examples are sparse.
    prior_df = docs.sparkSession.range(0, 21, 1, 1).select(
        col("id") / 20, col("id") / 20
    )
    isotonic = IsotonicRegression(featuresCol="raw", predictionCol="score")
    calibration_model = isotonic.fit(holdout_df.union(prior_df))
    return ToxicityModel(base_rate, lexicon, gbt_model, calibration_model)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that each row's full text is toxic.

    Only the text column is read, so identical texts get the same score. Null and empty texts are
    scored as texts without words, and invalid UTF-8 is replaced with U+FFFD, as in training. The
    output has one row per input row and is empty for empty input.
    """
    scored_row = col("row").withField("score", col("score"))
    return (
        _score_rows(docs, model, text).select(scored_row.alias("row")).select("row.*")
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows whose ``score_toxicity`` score is below ``threshold``, unchanged."""
    return (
        _score_rows(docs, model, text).filter(col("score") < threshold).select("row.*")
    )


def _score_rows(docs: DataFrame, model: ToxicityModel, text: str) -> DataFrame:
    row = struct("*").alias("row")
    if model.trees is None:
        return docs.select(row, lit(model.base_rate).alias("score"))
    features_df = docs.select(
        row, _feature_vector(docs, model.lexicon, text, lit(_FULL_LEXICON_VARIANT))
    )
    return model.calibration.transform(_with_raw_score(features_df, model.trees))


def _select_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    key: str,
    text: str,
    label: str,
) -> DataFrame:
    """Return the distinct training texts, each with its ``label``, ``digest`` and ``fold``."""
    texts_df = docs.select(col(key).alias("key"), _sanitize_utf8(text).alias("text"))
    sampled_labels_df = (
        labels.select(col(key).alias("key"), col(label).cast("double").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.max("label").alias("label"))
        .join(texts_df.select("key").distinct(), "key")
        .orderBy(xxhash64("key"), "key")
        .limit(max_examples)
    )
    digest = xxhash64("text")
    return materialize(
        texts_df.join(broadcast(sampled_labels_df), "key")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumns({"digest": digest, "fold": pmod(digest, lit(_NUM_FOLDS))})
    )


def _learn_lexicon(examples_df: DataFrame, base_rate: float) -> Lexicon:
    """Build a lexicon of the terms that are predictive of toxicity.

    A term must occur at least twice in toxic examples, and its toxic fraction must be at least
    halfway from ``base_rate`` to 1.
    """

    @arrow_udf("array<string>")
    def terms_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [extract_terms(texts[text_slice]) for text_slice in _batch_slices(texts)]
        )

    def term_weight(variant: int) -> Column:
        is_included = col("fold") != variant
        total_count = count_if(is_included)
        toxic_count = count_if(is_included & (col("label") == 1))
        is_predictive = (toxic_count >= 2) & (
            toxic_count >= total_count * (1 + base_rate) / 2
        )
        return when(
            is_predictive, toxic_count / (total_count + _SMOOTHING_COUNT)
        ).otherwise(0.0)

    variants = range(_FULL_LEXICON_VARIANT + 1)
    term_table = (
        examples_df.select(
            "fold", "label", explode_outer(terms_udf("text")).alias("term")
        )
        .filter(isnotnull("term"))
        .groupBy("term")
        .agg(array(*map(term_weight, variants)).alias("weights"))
        .filter(array_max("weights") > 0)
        .toArrow()
        .sort_by("term")
    )
    weights = (
        term_table["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(variants))
    )
    return Lexicon(term_table["term"].combine_chunks().cast("string"), weights)


def _feature_vector(
    df: DataFrame, lexicon: Lexicon, text: str, variant: Column
) -> Column:
    prepare_executors(df.sparkSession)
    lexicon_broadcast = df.sparkSession.sparkContext.broadcast(lexicon)

    @arrow_udf("array<double>")
    def features_udf(texts: pa.Array, variants: pa.Array) -> pa.Array:
        feature_batches = [
            extract_features(
                texts[text_slice],
                lexicon_broadcast.value,
                variants[text_slice].to_numpy(),
            )
            for text_slice in _batch_slices(texts)
        ]
        offsets = np.arange(len(texts) + 1) * len(FEATURES)
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(feature_batches).ravel()
        )

    return array_to_vector(features_udf(_sanitize_utf8(text), variant)).alias(
        "features"
    )


def _sanitize_utf8(text: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD.

    Spark strings can hold arbitrary bytes, but Arrow's string functions fail on invalid UTF-8.
    """
    return make_valid_utf8(coalesce(text, lit("")))


def _with_raw_score(features_df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    raw_score = vector_to_array(col("probability"))[1]
    return trees.transform(features_df).select(
        *features_df.columns, raw_score.alias("raw")
    )


def _batch_slices(texts: pa.Array) -> list[slice]:
    return list(
        slice_by_size(
            pc.binary_length(texts).fill_null(0).to_numpy(), _MAX_BATCH_TEXT_BYTES
        )
    )
