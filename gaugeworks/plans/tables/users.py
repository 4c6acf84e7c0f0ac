"""Loading the shop's users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gaugeworks.functions import exprs, with_columns
from gaugeworks.operators.paging import preview
from gaugeworks.registry import job
from gaugeworks.sources.catalog import DelimitedTable
from gaugeworks.sources.inputs import read_table
from gaugeworks.sources.versioned import VersionedTable
from gaugeworks.workspace import Workspace, materialize

USER_SCHEMA = "user_id BIGINT, nombre STRING, email STRING"


def load_users(users: DataFrame, workspace: Workspace) -> DelimitedTable:
    """Append the rows to the comma-delimited table `tienda.usuarios`, creating database and table if absent."""
    table = DelimitedTable(
        workspace.spark, f"{workspace.database('tienda')}.usuarios", USER_SCHEMA
    )
    table.create()
    table.append(users)
    return table


@job
def user_table_load(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load the comma-delimited user table and preview its first five rows with the total row count."""
    stored_users = load_users(
        read_table(spark, data_dir, "shop_users"), workspace or Workspace.scratch(spark)
    ).read()
    return preview(stored_users, 5).withColumn(
        "table_rows", stored_users.agg(count("*")).scalar()
    )


@job
def table_append(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load the users twice and count each row's copies, showing that values round-trip and reruns append duplicates."""
    workspace = workspace or Workspace.scratch(spark)
    users = read_table(spark, data_dir, "shop_users")
    load_users(users, workspace)
    stored_users = load_users(users, workspace).read()
    return stored_users.groupBy(stored_users.columns).agg(*exprs("count(*) AS copies"))


def merge_new_loads(users: DataFrame, workspace: Workspace) -> DataFrame:
    """Upsert unprocessed batches into the `current_users` table and return its contents.

    The latest batch takes precedence; ties within a batch are broken by greatest email, then greatest name. All
    pending batches can therefore be resolved in one aggregation, and only the users they contain are written.
    """
    table = VersionedTable(
        workspace, "current_users", f"{USER_SCHEMA}, first_batch INT, last_batch INT"
    )
    pending = users if table.step is None else users.filter(f"batch_no > {table.step}")
    updates = materialize(
        pending.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            *exprs(
                "max(struct(batch_no AS last_batch, email, nombre)) AS winner",
                "min(batch_no) AS first_new_batch",
            )
        )
        .select("user_id", "winner.*", "first_new_batch")
    )
    if (last_batch := updates.agg(F.max("last_batch")).first()[0]) is not None:
        existing = table.read_partitions_of(updates, ["user_id"]).select(
            "user_id", "first_batch"
        )
        merged = with_columns(
            updates.join(existing, "user_id", "left"),
            first_batch="nvl(first_batch, first_new_batch)",
        )
        table.upsert(merged, ["user_id"], step=last_batch)
    return table.read()


@job
def user_table_upsert(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert the user batches in order, keeping one current row per user across reruns and updates."""
    return merge_new_loads(
        read_table(spark, data_dir, "shop_users"), workspace or Workspace.scratch(spark)
    )
