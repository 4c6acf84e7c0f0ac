"""Export of the raw history as CSV input files for the main job."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import with_columns
from gaugeworks.functions.numbers import plain_decimal
from gaugeworks.functions.times import parse_timestamp, to_micros
from gaugeworks.plans.sensors.exports import validate_files, read_intake
from gaugeworks.plans.sensors.history import deduplicate_readings
from gaugeworks.plans.sensors.readings import read_readings, clean_timestamped_readings
from gaugeworks.plans.sensors.series import resample_readings, smooth_readings
from gaugeworks.registry import job
from gaugeworks.schemas import MEASURES, SENSOR_FIELDS
from gaugeworks.sources.files import subfolder_sql, write_concatenated_files
from gaugeworks.workspace import Workspace, materialize

_PATH_SQL = f"concat({subfolder_sql('home_id')}, '/', home_id, '_history.csv') AS path"


def export_history(readings: DataFrame, folder: str) -> DataFrame:
    """Overwrite each home's `<home_id>_history.csv` under `folder` and return the `path` of each file.

    Readings are deduplicated (keeping the last to land per timestamp), resampled to 15-minute intervals and smoothed.
    A file therefore has at most 96 records per day, regardless of reporting rate, and one task smooths and writes it.
    """
    deduplicated = deduplicate_readings(
        clean_timestamped_readings(readings, MEASURES, also=["landed_at"]),
        "landed_at, reading_id",
    )
    deduplicated = materialize(with_columns(deduplicated, reading_id=to_micros("ts")))
    resampled = resample_readings(deduplicated, distinct_times=True, whole_homes=True)
    resampled = with_columns(
        resampled, ts="grid_ts", reading_id=to_micros("grid_ts")
    ).drop("grid_ts")
    csv_line_expr = f"array_join(array(string(ts), {', '.join(map(plain_decimal, MEASURES))}), ',', '') AS piece"
    records = smooth_readings(resampled, whole_homes=True).selectExpr(
        "home_id", _PATH_SQL, "ts AS place", csv_line_expr
    )
    return write_concatenated_files(
        records,
        folder,
        head=",".join(SENSOR_FIELDS) + "\n",
        separator="\n",
        tail="\n",
        by="home_id",
    )


@job
def sensor_history_to_csv(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Write one deduplicated, gap-filled and smoothed CSV file per home, and read the records back.

    Files are written to `csv_folder` (default: `history_csv` in the workspace), which the main job can read directly.
    """
    folder = csv_folder or (workspace or Workspace.scratch(spark)).path("history_csv")
    files = validate_files(
        read_intake(
            spark, folder, export_history(read_readings(spark, data_dir), folder)
        )
    )
    measure_exprs = (
        f"try_cast(record[{index}] AS DOUBLE) AS {measure}"
        for index, measure in enumerate(MEASURES, start=1)
    )
    records = files.selectExpr("home_id", "posexplode(body) AS (place, record)")
    return records.selectExpr(
        "home_id",
        f"{parse_timestamp('record[0]')} AS ts",
        "place + 1L AS record_no",
        *measure_exprs,
    )
