"""Detect licences in documents using the Dice coefficient of word bigrams.

Text is normalised to lower-case alphanumeric words, which removes punctuation, comment markers and
line wrapping. A licence may be a whole file, one line or many paragraphs of a long text. The text
is therefore split into sentences, with line breaks also treated as boundaries, and every span of
consecutive sentences is compared with the templates.

Two sets with a coefficient of at least ``t`` differ in size by a factor of at most ``(2 - t) / t``,
so longer spans are pruned. The same bound limits how many of a template's bigrams a match can
lack, so a text that contains none of the longest ones (the anchor bigrams) is filtered out before
sentence splitting. Texts are never shuffled.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    floor,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from crewledger.llm.license_runs import TemplateMatcher, TemplateBigrams
from crewledger.llm.license_templates import TEMPLATES, Template
from crewledger.llm.tasks import prepare_executors
from crewledger.operators.joins import lookup_join

# The templates' bigrams are broadcast, so their number has to be bounded.
MAX_TEMPLATE_CHARACTERS = 8_000_000

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_SENTENCE_END_PATTERN = r"\n|[.!?]\s"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, best ``license`` and its ``dice`` score, and all matched ``licenses``.

    A span matches only its most similar template, and only if the coefficient reaches ``threshold``
    and most of their shared bigrams occur outside higher-scoring matches. Ties are broken by
    licence name. If nothing matches, as with null and empty texts, ``license`` and ``dice`` are
    null and ``licenses`` is empty. Texts are never truncated. Each input row produces one output
    row, and rows with the same key, including null, are treated as one document. Empty input
    produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    prepare_executors(spark)
    matcher = TemplateMatcher(
        _build_template_bigrams(spark, templates, threshold), threshold
    )
    broadcast_matcher = spark.sparkContext.broadcast(matcher)

    @arrow_udf("map<string, double>")
    def match_licenses(texts: pa.Array) -> pa.Array:
        scores = [
            list(broadcast_matcher.value.licenses_in(doc.as_py()).items())
            for doc in texts
        ]
        return pa.array(scores, pa.map_(pa.string(), pa.float64()))

    texts = docs.select(col(key).alias("key"), _normalise_text(text).alias("text"))
    matches = (
        _split_candidate_sentences(texts, set(matcher.by_telltale))
        .select("key", explode(match_licenses("sentences")).alias("license", "dice"))
        .select("key", struct(-col("dice"), "license", "dice").alias("best"))
        .groupBy("key")
        .agg(F.min("best").alias("best"), collect_set("best.license").alias("licenses"))
    )
    return lookup_join(
        docs.select(col(key).alias("key")), matches, ["key"], nulls_match=True
    ).select(
        col("key").alias(key),
        "best.license",
        "best.dice",
        coalesce(sort_array("licenses"), array()).alias("licenses"),
    )


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[Template], threshold: float
) -> list[TemplateBigrams]:
    """Compute each template's bigrams, its anchors and the size bounds for a matching span."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates hold over {MAX_TEMPLATE_CHARACTERS} characters"
        )
    columns = {
        "license": pa.array([template.license for template in templates], "string"),
        "text": pa.array([template.text for template in templates], "string"),
    }
    size = F.size("bigrams")
    ratio = (2 - threshold) / threshold
    bounds = {
        "template_size": size,
        "least": floor(size / ratio),
        "most": ceil(size * ratio),
    }
    templates_df = (
        spark.createDataFrame(pa.table(columns))
        .withColumn("words", _extract_words(_normalise_text("text")))
        .select("license", _distinct_bigrams(col("words")).alias("bigrams"))
        .withColumns(bounds)
        .withColumn("telltales", _anchor_bigrams())
    )
    return [
        TemplateBigrams(*row)
        for row in templates_df.select(*TemplateBigrams._fields).collect()
    ]


def _anchor_bigrams() -> Column:
    """Select a template's longest bigrams, one more than a match can lack (prefix filtering).

    Every match therefore contains at least one of them.
    """
    by_length = transform("bigrams", lambda x: struct(-length(x), x.alias("bigram")))
    max_missing = (col("template_size") - col("least")).cast("int")
    return F.slice(sort_array(by_length), 1, max_missing + 1)["bigram"]


def _contains_any_bigram(bigrams: set[str]) -> Column:
    """Check whether the ``words`` column contains any of the bigrams.

    The first word is tested before concatenating, so few bigrams have to be built.
    """

    def to_sql_list(values: set[str]) -> str:
        return ", ".join(f"'{value}'" for value in sorted(values)) or "NULL"

    first_word_matches = (
        f"word IN ({to_sql_list({bigram.split()[0] for bigram in bigrams})})"
    )
    bigram_matches = (
        f"concat(word, ' ', get(words, place + 1)) IN ({to_sql_list(bigrams)})"
    )
    return expr(
        f"size(filter(words, (word, place) -> {first_word_matches} AND {bigram_matches})) > 0"
    )


def _split_candidate_sentences(texts: DataFrame, anchors: set[str]) -> DataFrame:
    """Keep texts that contain an anchor bigram and split them into ``sentences``, one per line."""
    lines = transform(
        split("text", _SENTENCE_END_PATTERN),
        lambda x: array_join(_extract_words(x), " "),
    )
    # Use explode to drop rows: a filter would re-split the text into words for every bigram built.
    sentences = explode(
        when(_contains_any_bigram(anchors), array(array_join(lines, "\n")))
    )
    return texts.withColumn("words", _extract_words(col("text"))).select(
        "key", sentences.alias("sentences")
    )


def _normalise_text(text: str) -> Column:
    return replace(lower(text), lit("licence"), lit("license"))


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _distinct_bigrams(words: Column) -> Column:
    """Return the distinct pairs of adjacent words."""
    next_words = F.slice(words, 2, F.size(words))
    return array_distinct(
        transform(next_words, lambda word, i: concat_ws(" ", words[i], word))
    )
