"""Allow or block URLs by host and path rules, using only built-in Spark functions.

Evaluating every rule against every URL would be a cross join. Instead, each rule is indexed by
its literal token that is least frequent among the URLs. Joining on a URL's tokens yields a few
candidate rules, and only their regular expressions are evaluated.
"""

import json
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    from_json,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
    zeroifnull,
)

from crewledger.operators.joins import lookup_join
from crewledger.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = r"[A-Za-z0-9]++"
# A token next to a wildcard, or at the end of a path prefix, may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = rf"(?<![A-Za-z0-9*]){_TOKEN_PATTERN}(?=[^*])"
# Added to every URL's tokens, and used as the index key for rules with no whole token.
_CATCH_ALL_TOKEN = ""


def filter_urls(
    pages_df: DataFrame, rules_df: DataFrame, *, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each row's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased,
    and the path from there to ``?`` or ``#``. ``rules_df`` has the ``create_rules_df`` schema. A
    rule matches its host and all subdomains if its path is a prefix of the URL's path, and ``*``
    in either part matches any sequence of characters. The longest matching rule wins; ties go to
    block rules, then to the lexicographically last. If none matches, ``rule`` is null and
    ``default`` applies.

    Returns one row per input row, including duplicates. A null URL, or one without ``://``, has an
    empty host and path. URLs may be of any length, and either DataFrame may be empty. A rule with
    no host or verdict is ignored, a rule with no path matches every path, and a leading slash is
    added to a rule's path if missing.
    """
    url_col = coalesce(col(url), lit(""))
    host = _lower_ascii(regexp_extract(url_col, _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url_col, _HOST_AND_PATH_PATTERN, 2)
    parsed_df = pages_df.withColumns({"host": host, "path": path}).select(
        struct("*").alias("row"), concat("host", "path").alias("address")
    )
    tokens_df = _tokenize_addresses(materialize(parsed_df.select("address").distinct()))
    priority = struct(length("rule"), col("verdict") == BLOCK, "rule", "verdict")
    matches_df = (
        lookup_join(
            tokens_df, materialize(index_rules(rules_df, tokens_df)), ["token"], "inner"
        )
        .filter(regexp_like("address", "pattern"))
        .groupBy("address")
        .agg(F.max(priority).alias("best"))
    )
    output_row = (
        col("row")
        .withField("rule", col("best.rule"))
        .withField("verdict", coalesce("best.verdict", lit(default)))
    )
    return (
        lookup_join(parsed_df, matches_df, ["address"])
        .select(output_row.alias("row"))
        .select("row.*")
    )


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of ``host``, ``path`` and ``verdict`` from a short list of rules."""
    exploded_df = spark.tvf.explode(
        from_json(lit(json.dumps(rules)), "array<array<string>>")
    )
    return exploded_df.select(*(col("col")[i] for i in range(3))).toDF(
        "host", "path", "verdict"
    )


def index_rules(rules_df: DataFrame, tokens_df: DataFrame) -> DataFrame:
    """Return each distinct ``rule`` with its ``verdict``, regex ``pattern`` and index ``token``.

    ``tokens_df`` has one row per address and ``token``, and is used to count token frequencies.
    """
    host = _lower_ascii(col("host"))
    path = regexp_replace(coalesce("path", lit("")), r"\A(?=[^/])", "/")
    path_or_root = when(path == "", "/").otherwise(path)
    pattern = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, wildcard="[^/]*"),
        lit(r"(?![^/])"),
        _wildcard_to_regex(path, wildcard=".*"),
    )
    literals = regexp_extract_all(
        concat(host, path_or_root), lit(_WHOLE_TOKEN_PATTERN), 0
    )
    rule_tokens_df = rules_df.dropna(subset=["host", "verdict"]).select(
        concat(host, path).alias("rule"),
        "verdict",
        pattern.alias("pattern"),
        explode_outer(literals).alias("token"),
    )
    token_counts_df = tokens_df.groupBy("token").agg(count("*").alias("uses"))
    rarest_token = min_by("token", struct(zeroifnull("uses"), "token"))
    return (
        lookup_join(rule_tokens_df, token_counts_df, ["token"])
        .groupBy("rule", "verdict", "pattern")
        .agg(coalesce(rarest_token, lit(_CATCH_ALL_TOKEN)).alias("token"))
    )


def _tokenize_addresses(addresses_df: DataFrame) -> DataFrame:
    tokens = array_distinct(regexp_extract_all("address", lit(_TOKEN_PATTERN), 0))
    return addresses_df.select(
        "address", explode(array_append(tokens, _CATCH_ALL_TOKEN)).alias("token")
    )


def _wildcard_to_regex(rule_part: Column, wildcard: str) -> Column:
    escaped = regexp_replace(rule_part, r"[\p{Punct}&&[^*]]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard))


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
