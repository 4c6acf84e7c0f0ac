"""Archive web pages as WARC files with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs, with_columns
from gaugeworks.llm.corpus import stage_to_storage
from gaugeworks.llm.tasks import to_utf8
from gaugeworks.llm.warc.source import SCHEMA, WarcDataSource
from gaugeworks.operators.joins import lookup_join, salted_join
from gaugeworks.sources.folders import Folder

# Standard WARC profile for a revisit record whose payload is identical to that of the record it refers to.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def read_warc(
    spark: SparkSession, path: str, schema: str = SCHEMA, **options: str | int | bool
) -> DataFrame:
    """Read the WARC records at `path`; see `WarcDataSource`. Enables Python filter pushdown for the session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    _register_data_source(spark)
    options = {"min_partitions": spark.sparkContext.defaultParallelism, **options}
    return (
        spark.read.format("warc")
        .schema(schema)
        .options(**options)
        .load(Folder(spark, path).uri)
    )


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    **options: str | int,
) -> None:
    """Append archives to `folder` with one record per row of `page_id`, `url` and `html`; other columns are ignored.

    The payload is the UTF-8 encoded html, or empty if null. Among duplicate payloads of at least `min_revisit_bytes`,
    the page with the largest id becomes the response record and the rest become revisit records that refer to it. Null
    ids sort lowest, rows tied for the largest id are all responses, and a null url omits the target URI header.
    `captured_at` defaults to the current time. Empty input creates the folder but writes no files.
    """
    spark = pages.sparkSession
    df = pages.select(
        *exprs("bigint(page_id) AS page_id", "string(url) AS url"),
        to_utf8("html").alias("payload"),
    )
    df = with_columns(df, content="sha2(payload, 256)")
    hash_expr = "md5(to_json(struct(page_id, url, content)))"
    uuid_expr = f"regexp_replace({hash_expr}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.+)', '<urn:uuid:$1-$2-3$3-8$4-$5>')"
    df = with_columns(df, record_id=uuid_expr)

    # Find duplicates by digest to avoid shuffling the payloads.
    by_digest = df.filter(f"length(payload) >= {min_revisit_bytes}").groupBy("content")
    digest_stats = by_digest.agg(
        *exprs("max(struct(page_id, record_id)) AS original", "count(*) AS copies")
    )
    df = lookup_join(
        df,
        stage_to_storage(digest_stats.filter("copies > 1").drop("copies")),
        ["content"],
        "page_id",
        "left",
    )
    records = with_columns(
        df, is_revisit="original IS NOT NULL AND NOT page_id <=> original.page_id"
    ).selectExpr(
        "if(is_revisit, 'revisit', 'response') AS record_type",
        "record_id",
        f"'{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}' AS date",
        "url AS target_uri",
        "if(is_revisit, original.record_id, NULL) AS refers_to",
        "'text/html; charset=utf-8' AS content_type",
        f"map('Page-ID', string(page_id), 'WARC-Profile', if(is_revisit, '{_IDENTICAL_PAYLOAD_PROFILE}', NULL)) AS headers",
        "payload",
    )
    _register_data_source(spark)
    records.write.format("warc").mode("append").options(**options).save(
        Folder(spark, folder).uri
    )


def read_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Build an index of the output of `write_pages`, reading every payload and verifying its digest.

    Return one row per record: `page_id`, `payload_bytes` and `payload_digest` (base32 SHA-1) of the full payload,
    `record_type`, `refers_to` (for a revisit, the response's page id) and `url`.
    """
    records = read_warc(spark, folder, verify=True).filter(
        "record_type IN ('response', 'revisit')"
    )
    records = stage_to_storage(
        records.selectExpr(
            "bigint(headers['page-id']) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "substring_index(payload_digest, ':', -1) AS payload_digest",
            "record_type",
            "nvl(refers_to, record_id) AS response_id",
            "target_uri AS url",
        )
    )
    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "response_id", "page_id AS refers_to", "payload_bytes"
    ).distinct()
    revisits = records.filter("record_type = 'revisit'").drop("payload_bytes")
    index = responses.unionByName(
        salted_join(revisits, originals, ["response_id"], "page_id", "left"), True
    )
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _register_data_source(spark: SparkSession) -> None:
    # Spark resolves Python data sources from the thread's active session, not the DataFrame's session.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcDataSource)
