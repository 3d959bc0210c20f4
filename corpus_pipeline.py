"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last keep the ``documents`` schema.
Null and empty texts are handled like any other, except that they are duplicates of each other.
Texts are never truncated, and empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession

from crewledger.llm.mixing import mix_sources
from crewledger.llm.queries import (
    MIXTURE,
    encode_and_decode,
    read_table,
    toxicity_model,
)
from crewledger.llm.simhash import drop_near_duplicates
from crewledger.llm.toxicity import drop_toxic
from crewledger.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``.

    Duplicate rows are kept or dropped together. Without training labels, nothing is dropped.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled rows keep their id.

    Documents without a source are treated as one source, and duplicate rows are sampled together.
    """
    return mix_sources(docs, MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and add digests of the ids and decoded text."""
    return encode_and_decode(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
