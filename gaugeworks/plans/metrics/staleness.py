"""Derive staleness markers, so that a stopped container need not be reported for a full lookback window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs, with_columns
from gaugeworks.functions.times import (
    MINUTE,
    SECOND,
    from_micros,
    period_index,
    to_micros,
)
from gaugeworks.operators.joins import lookup_join
from gaugeworks.operators.ordered import with_lag
from gaugeworks.plans.metrics.samples import SERIES, group_by_minute, read_samples
from gaugeworks.registry import job
from gaugeworks.workspace import materialize

# Compact surrogate keys for the labels. xxhash64 skips nulls, so each label's null flag is hashed too.
_ID_EXPRS = {
    "host_id": "nvl2(host, xxhash64(host), NULL)",
    "series_id": f"xxhash64({', '.join(f'{label}, {label} IS NULL' for label in SERIES)})",
}


def find_staleness_markers(
    samples: DataFrame, scrape_interval: int = 5 * SECOND
) -> DataFrame:
    """Return one row per sample after which its series went stale, with the `cause` and when the series resumed.

    The cause is 'missed_scrape' if the host's next scrape (or the end of the table, if there is none) is at least
    1.5 intervals away, and 'vanished' if that scrape was on time but omitted the series. Sample values are ignored.
    """
    # Grouping by minute sorts all samples in a task, and labels account for most of their size. Use hashed IDs
    # instead, unless there is a series or host hash collision, and join the labels back onto the markers only.
    labels = materialize(with_columns(samples.select(*SERIES).distinct(), **_ID_EXPRS))
    ids_are_unique = "count(DISTINCT series_id) = count(*) AND count(DISTINCT host_id) = count(DISTINCT host)"
    if not labels.selectExpr(ids_are_unique).first()[0]:
        return _find_series_markers(samples, SERIES, "host", scrape_interval)
    # Materialize the markers before the join so that the sorting tasks need not hold the labels in memory too.
    markers = materialize(
        _find_series_markers(
            with_columns(samples, **_ID_EXPRS),
            list(_ID_EXPRS),
            "host_id",
            scrape_interval,
        )
    )
    return labels.join(markers, list(_ID_EXPRS)).drop(*_ID_EXPRS)


def _find_series_markers(
    samples: DataFrame, series_cols: Sequence[str], host_col: str, scrape_interval: int
) -> DataFrame:
    """Find staleness markers for the series keyed by `series_cols`, which must include `host_col`."""
    minutes = group_by_minute(samples, labels=series_cols, times_only=True)
    minutes = materialize(
        minutes.selectExpr(
            *series_cols, "minute", "points.at AS times", "points[0].at AS opens"
        )
    )
    scrapes = samples.select(host_col, "ts").distinct()
    scrapes = materialize(
        with_columns(
            scrapes, minute=period_index("ts", MINUTE), at=to_micros("ts")
        ).drop("ts")
    )
    last_scrape_at = scrapes.selectExpr("nvl(max(at), 0)").first()[0]
    # A lag in descending time order acts as a lead.
    next_scrapes = materialize(
        with_lag(scrapes, [host_col], ["-at"], ["at"])
        .groupBy(host_col, "minute")
        .agg(
            *exprs(
                "map_from_entries(collect_list(struct(at, previous_at))) AS scrape_after"
            )
        )
    )
    enriched = with_lag(minutes, series_cols, ["-minute"], ["opens"])
    enriched = lookup_join(
        enriched,
        next_scrapes,
        [host_col, "minute"],
        f"struct({', '.join(series_cols)})",
    )
    points = enriched.selectExpr("*", "posexplode(times) AS (i, at)")
    points = with_columns(
        points,
        next_scrape="scrape_after[at]",
        returns_at="nvl(get(times, i + 1), previous_opens)",
    )
    points = with_columns(
        points,
        is_missed=f"nvl(next_scrape, {last_scrape_at}L) - at >= {scrape_interval * 3 // 2}",
    )
    return points.filter("is_missed OR NOT returns_at <=> next_scrape").selectExpr(
        *series_cols,
        f"{from_micros('at')} AS last_ts",
        f"{from_micros(f'if(is_missed, at + {scrape_interval}, next_scrape)')} AS stale_ts",
        "if(is_missed, 'missed_scrape', 'vanished') AS cause",
        f"{from_micros('returns_at')} AS returned_ts",
    )


@job
def metric_staleness_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each series goes stale because a scrape was missed or did not include it."""
    return find_staleness_markers(read_samples(spark, data_dir))
