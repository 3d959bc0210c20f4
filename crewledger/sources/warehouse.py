"""Bronze, silver and gold tables under one root directory, registered in the Spark catalog."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crewledger.sources import files
from crewledger.sources.scratch import create_scratch_folder
from crewledger.sources.versioned import WRITE_VERSION_COLUMN, VersionedTable

LAYERS = ("bronze", "silver", "gold")
SCRATCH_PREFIX_SETTING = "spark.crewledger.scratchPrefix"

# Views list up to this many folders individually. Beyond that they use a glob pattern, which
# makes Spark log a warning.
_MAX_NAMED_FOLDERS = 8


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables addressed as ``layer.table``.

    The files under ``root`` are the source of truth; catalog views expose them to SQL users.
    ``prefix`` namespaces warehouses that share a catalog, as in ``staging_bronze.employees``.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that lasts for the lifetime of the application.

        In a shared metastore, its databases are prefixed to avoid colliding with the real layers.
        """
        is_in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        prefix = spark.conf.get(
            SCRATCH_PREFIX_SETTING, "" if is_in_memory else "scratch_"
        )
        return cls(spark, create_scratch_folder(spark), prefix)

    def table(self, name: str) -> VersionedTable:
        """Return a handle to the named table, which may not exist yet."""
        return VersionedTable(self.spark, f"{self.root}/{name.replace('.', '/')}")

    def stored_names(self) -> list[str]:
        """List the names of all published tables, whether or not they are in the catalog."""
        names = (
            f"{layer}.{table}"
            for layer in LAYERS
            for table in files.list_names(self.spark, f"{self.root}/{layer}")
        )
        return [name for name in names if self.table(name).latest()]

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the stream that writes to the named table."""
        return f"{self.root}/checkpoints/{name}"

    def create_layers(self, *layers: str) -> None:
        """Create any missing databases for the given layers (all three by default)."""
        for layer in layers or LAYERS:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self._identifier(layer)} LOCATION {{folder}}",
                folder=files.qualify_path(self.spark, f"{self.root}/{layer}"),
            )

    def store(self, name: str, df: DataFrame) -> None:
        """Overwrite a table and register it in the catalog."""
        self.table(name).overwrite(df)
        self.register(name)

    def register(self, name: str) -> None:
        """Register a view of a table's latest version, with the latest row per key if keyed."""
        table = self.table(name)
        version = table.version()
        selects = []
        for missing_columns, folders in table.folders_by_lacking_columns(
            version
        ).items():
            if len(folders) > _MAX_NAMED_FOLDERS:
                folders = ["{" + ",".join(folders) + "}"]
            select_list = _build_select_list(version.schema, missing_columns)
            selects += (
                self._select(select_list, table.location(folder)) for folder in folders
            )
        empty_query = f"SELECT {_build_select_list(version.schema, version.schema.names)} WHERE false"
        query = " UNION ALL ".join(selects) or empty_query
        if WRITE_VERSION_COLUMN in version.schema.names:
            query = _build_latest_rows_query(
                query, version.schema[WRITE_VERSION_COLUMN].metadata["keys"]
            )
        self._replace_view(name, query)

    def register_files(self, name: str, columns: list[str], path: str) -> None:
        """Register a view over existing Parquet files without copying them."""
        self._replace_view(name, self._select(", ".join(map(quoted, columns)), path))

    def restore(self, name: str) -> bool:
        """Register a table stored by an earlier run, if any. Return whether it is registered."""
        if self.table(name).latest():
            self.register(name)
        return self.is_registered(name)

    def create_view(self, name: str, query: str, **sources: str) -> None:
        """Create or replace a view. ``sources`` maps each ``{placeholder}`` to a catalog name."""
        identifiers = {key: self._identifier(source) for key, source in sources.items()}
        self._replace_view(name, query.format_map(identifiers))

    def create_function(self, name: str, definition: str) -> None:
        """Create or replace a SQL function."""
        self.create_layers(name.partition(".")[0])
        self.spark.sql(
            f"CREATE OR REPLACE FUNCTION {self._identifier(name)} {definition}"
        )

    def view(self, name: str) -> DataFrame:
        """Read a view or registered table through the catalog, as a SQL user would."""
        return self.spark.table(self._identifier(name))

    def is_registered(self, name: str) -> bool:
        """Return whether the table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self._identifier(name))

    def _select(self, select_list: str, path: str) -> str:
        return f"SELECT {select_list} FROM parquet.{quoted(files.qualify_path(self.spark, path))}"

    def _replace_view(self, name: str, query: str) -> None:
        """Create a view, or alter it if it exists.

        ``CREATE OR REPLACE`` drops the view first, so concurrent readers could find it missing.
        """
        if self.is_registered(name):
            self.spark.sql(f"ALTER VIEW {self._identifier(name)} AS {query}")
        else:
            self.create_layers(name.partition(".")[0])
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self._identifier(name)} AS {query}"
            )

    def _identifier(self, name: str) -> str:
        return ".".join(map(quoted, f"{self.prefix}{name}".split(".")))


def quoted(name: str) -> str:
    """Quote a SQL identifier with backticks, escaping any that it contains."""
    return "`" + name.replace("`", "``") + "`"


def _build_select_list(schema: StructType, missing_columns: Sequence[str]) -> str:
    return ", ".join(
        (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            if field.name in missing_columns
            else quoted(field.name)
        )
        for field in schema
    )


def _build_latest_rows_query(query: str, keys: Sequence[str]) -> str:
    window = f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {WRITE_VERSION_COLUMN} DESC"
    ranked_query = f"SELECT *, row_number() OVER ({window}) AS _age FROM ({query})"
    return f"SELECT * EXCEPT ({WRITE_VERSION_COLUMN}, _age) FROM ({ranked_query}) WHERE _age = 1"
