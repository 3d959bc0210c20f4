"""Predefined jobs that apply each operator to a full table from a directory of Parquet tables."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from crewledger.llm import bpe
from crewledger.llm.licenses import scan_licenses
from crewledger.llm.mixing import MixtureConfig, plan_mix
from crewledger.llm.neighbours import build_index, search_index
from crewledger.llm.sharding import (
    document_bytes,
    assign_slots,
    shard_documents,
    write_shards,
)
from crewledger.llm.simhash import near_duplicate_groups
from crewledger.llm.token_counts import count_tokens
from crewledger.llm.top_k import quantize, top_k
from crewledger.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from crewledger.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rules_df
from crewledger.llm.vocabulary import load_vocabulary
from crewledger.sources.raw import get_raw_path
from crewledger.sources.scratch import create_scratch_folder

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
MIXTURE = MixtureConfig(weights=(5, 2, 1), share=1.0, max_repeats=3)
NUM_SHARDS = 40
TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(get_raw_path(data_dir, name))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict for each page's URL, and the rule that matched."""
    verdicts_df = filter_urls(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the source mixture."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), MIXTURE)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to size-balanced shards by language and length, and return a manifest.

    Sizes and checksums are computed from the written texts; a null text counts as empty.
    """
    docs = read_table(spark, data_dir, "documents")
    sharded_df = shard_documents(docs, ["lang", "n_chars"], shards=NUM_SHARDS)
    manifest_df = write_shards(
        sharded_df, f"{create_scratch_folder(spark)}/shards"
    ).select(
        "doc_id",
        document_bytes().alias("size"),
        zeroifnull(crc32(col("text").cast("binary"))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
    )
    return assign_slots(manifest_df).withColumn("grown_shard", lit(None).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the top five others by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    quantized_df = embeddings.withColumn("embedding", quantize("embedding", 256))
    return top_k(quantized_df.filter(col("vec_id") % 50 == 0), quantized_df, 5)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, return ten approximate nearest neighbours from the graph index."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(col("vec_id") % 100 == 0), 10
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    return encode_and_decode(read_table(spark, data_dir, "documents")).drop("ids")


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Return each document's ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``ids``.

    Token ids are hashed as little-endian 32-bit integers, and the decoded text as UTF-8.
    """

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        buffers = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
        return pa.array([sha256(buffer).hexdigest() for buffer in buffers], "string")

    vocabulary = load_vocabulary(TOKENIZER)
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), load_vocabulary(TOKENIZER)
    )
    return counts_df.select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
