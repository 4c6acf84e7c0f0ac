"""Managed tables in the Spark catalog."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, raise_error, when

from gaugeworks.functions import quoted
from gaugeworks.sources.folders import Folder

# Null marker for delimited tables. Spark reads the marker as null even when quoted, so the usual `\N` is
# suffixed with a Unicode noncharacter, which is reserved for this kind of internal use.
_NULL_MARKER = "\\N\uffff"


@dataclass(frozen=True)
class ManagedTable:
    """A catalog-managed table named `database.table`. Subclasses define the storage format."""

    spark: SparkSession
    name: str
    columns: str

    storage: ClassVar[str]

    def create(self) -> None:
        """Create the table if it does not exist, preserving any existing data."""
        database, table = self.name.split(".")
        table_dir = Folder(
            self.spark,
            f"{self.spark.catalog.getDatabase(database).locationUri}/{table}",
        )
        # Without a metastore, table metadata is lost when the application exits, but the data files remain.
        location_clause = (
            f"LOCATION {quoted(table_dir.uri)}" if table_dir.exists() else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.columns}) {self.storage} {location_clause}"
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name. Not idempotent: repeating an append writes duplicates."""
        df.select(*self.spark.table(self.name).columns).write.insertInto(self.name)

    def read(self) -> DataFrame:
        """Return all rows in the table."""
        return self.spark.table(self.name)


class ParquetTable(ManagedTable):
    """A managed table stored as Snappy-compressed Parquet."""

    storage = "USING parquet OPTIONS (compression 'snappy')"


class DelimitedTable(ManagedTable):
    """A managed CSV table whose strings round-trip unchanged through plain SQL reads and writes.

    CSV quoting preserves commas, quotes and line breaks. Multiline CSV files are not splittable, so the number of
    records per file is capped. `append` rejects strings equal to the null marker.
    """

    storage = rf"""USING csv OPTIONS (
        sep ',', escape '"', quoteAll 'true', multiLine 'true', lineSep '\n', nullValue {quoted(_NULL_MARKER)},
        ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false', maxRecordsPerFile '1000000')"""

    def append(self, df: DataFrame) -> None:
        error_expr = raise_error(
            lit(f"{self.name} cannot tell its null marker from null.")
        )
        string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
        checked_cols = {
            name: when(df[name] == _NULL_MARKER, error_expr).otherwise(df[name])
            for name in string_cols
        }
        super().append(df.withColumns(checked_cols))
