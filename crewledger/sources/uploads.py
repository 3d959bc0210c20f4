"""Parse uploaded CSV files, each stored whole in a ``csv_text`` column, into lines and fields.

Spark's CSV reader applies one schema to all files and reports neither line numbers nor which lines
are malformed. Each office sends its own header, so these files are parsed with Spark's string
functions instead. A file's lines stay in the task that read it, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    col,
    concat,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from crewledger.functions.text import empty_to_null, trim_lower
from crewledger.functions.times import instant_to_utc_ntz
from crewledger.sources.csv_files import LANDING_OPTIONS

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Matches a fully quoted field with inner quotes doubled, or a field without quotes.
# Possessive quantifiers prevent backtracking, so matching runs in linear time.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def read_uploads(
    spark: SparkSession, folder: str, feed: str, *, stream: bool = False
) -> DataFrame:
    """Read each small file under an upload folder as one row in the ``landing_files`` schema."""
    reader = (spark.readStream if stream else spark.read).options(**LANDING_OPTIONS)
    return reader.text(folder, wholetext=True).select(
        "_metadata.file_path",
        lit(feed).alias("feed"),
        instant_to_utc_ntz(col("_metadata.file_modification_time")).alias("landed_at"),
        col("value").alias("csv_text"),
    )


def parse_headers(files_df: DataFrame) -> DataFrame:
    """Add each file's ``lines``, header line number (``header_no``) and column names (``header``).

    The header is the first non-empty line. ``header`` is null if the file has no such line.
    """
    text = col("csv_text")
    content = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(
        text
    )
    header_line = get(array_remove("lines", ""), 0)
    return files_df.withColumn("lines", split(content, r"\r?\n")).withColumns(
        {
            "header_no": array_position("lines", header_line),
            "header": transform(split(header_line, ","), trim_lower),
        }
    )


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per non-empty line, including headers, with its 1-based source line number.

    ``fields`` holds a data line's unquoted values, with empty strings converted to null. The array
    itself is null for the header and for lines with malformed quoting or the wrong field count.
    """
    line = col("line")
    lines_df = (
        parse_headers(files_df)
        .select("*", posexplode_outer("lines").alias("index", "line"))
        .filter(line != "")
        .withColumn("line_no", col("index").cast("bigint") + 1)
        .withColumns(
            {"is_header": col("line_no") == col("header_no"), "fields": _fields(line)}
        )
    )
    is_valid_record = ~col("is_header") & (array_size("fields") == array_size("header"))
    fields = when(is_valid_record, col("fields")).alias("fields")
    return lines_df.select(
        "file_path", "feed", "line_no", "line", "header", "is_header", fields
    )


def data_lines(files_df: DataFrame, feed: str) -> DataFrame:
    """Return the parsed lines of one feed's files, excluding headers."""
    return parse_lines(files_df.filter(col("feed") == feed)).filter(~col("is_header"))


def get_field(name: Column | str) -> Column:
    """Return a line's value for the first header column with this name, or null if none exists."""
    return get("fields", array_position("header", name).cast("int") - 1)


def _fields(line: Column) -> Column:
    def unquote_field(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    terminated_line = concat(line, lit(","))
    raw_fields = regexp_extract_all(terminated_line, lit(f"({_CSV_FIELD_PATTERN}),"), 1)
    values = when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:{_CSV_FIELD_PATTERN},)++\z"),
        transform(raw_fields, unquote_field),
    )
    return transform(values, empty_to_null)
