"""Helpers for building and querying small test corpora. All text is synthetic."""

from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df, get_sample_dir

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    address best bigrams block bucket bytes chance component component_id copies copy count cut dice
    features fingerprint fold group host id ids key key_hash label layout license low mask n_tokens
    node number paragraphs path point prediction probability rank raw rawPrediction row rule score
    shard size slot target ticket tie tile token value vector verdict wanted weight words
""".split() + ["with.dot", "with space"]


def generate_text(num_words: int, seed: int = 0) -> str:
    """Generate text made of random two-syllable words."""
    rng = Random(seed)
    syllables = [consonant + vowel for consonant in "bdgklmnprs" for vowel in "aeo"]
    return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(num_words))


def documents(texts, source: str | None = "web") -> DataFrame:
    """Build a documents DataFrame from texts, with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(DOCUMENT_SCHEMA, rows)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for every name the operators use, to test for name collisions."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, column: str, key: str = "doc_id") -> dict:
    """Collect a dict mapping each ``key`` value to its ``column`` value."""
    return {row[key]: row[column] for row in collect_dicts(df.select(key, column))}


def load_sample_table(name: str, scale: str = "sf0.01") -> list[dict]:
    """Load the rows of a sample table as dicts."""
    return pq.read_table(f"{get_sample_dir(scale)}/{name}.parquet").to_pylist()


def run_corpus_sql(sql: str, scale: str = "sf0.01") -> pa.Table:
    """Run a DuckDB query against the sample corpus."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(
                f"{get_sample_dir(scale)}/{name}.parquet"
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()
