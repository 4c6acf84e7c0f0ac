"""Loading and paginating customer addresses."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.operators.paging import pages, with_page_slots
from gaugeworks.registry import job
from gaugeworks.schemas import TABLE_SCHEMAS
from gaugeworks.sources.catalog import ParquetTable
from gaugeworks.sources.inputs import read_table
from gaugeworks.workspace import Workspace

PAGE_SIZE = 2


def load_customers(addresses: DataFrame, workspace: Workspace) -> ParquetTable:
    """Append the rows to the Parquet table `tienda.customers`, creating database and table if absent."""
    table = ParquetTable(
        workspace.spark,
        f"{workspace.database('tienda')}.customers",
        TABLE_SCHEMAS["customer_addresses"],
    )
    table.create()
    table.append(addresses)
    return table


@job
def customer_table_paged(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load the Parquet customer table and return every row with its page number and position, two rows per page."""
    table = load_customers(
        read_table(spark, data_dir, "customer_addresses"),
        workspace or Workspace.scratch(spark),
    )
    return with_page_slots(table.read(), PAGE_SIZE)


@job
def table_scan_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the customer addresses, two rows per page, and serialize each page as a JSON array for clients."""
    return pages(
        read_table(spark, data_dir, "customer_addresses"), PAGE_SIZE
    ).selectExpr(
        "page_no",
        "size(page_rows) AS row_count",
        "to_json(page_rows, map('ignoreNullFields', 'false')) AS page_json",
    )
