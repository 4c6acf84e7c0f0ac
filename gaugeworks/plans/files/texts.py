"""Write and read UTF-8 text files.

Each file is stored at its requested path under `texts/`. If that path would escape the directory, is invalid, or
conflicts with another path's file or directory, the file is stored under the path's hash in `relocated_texts/`. The
`text_places` table maps requested paths to storage paths.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs, quoted, with_columns
from gaugeworks.functions.text import line_count
from gaugeworks.registry import job
from gaugeworks.sources.files import read_files, write_files
from gaugeworks.sources.inputs import read_table
from gaugeworks.sources.versioned import VersionedTable
from gaugeworks.workspace import Workspace, materialize

log = logging.getLogger(__name__)

# Common filesystem limits for a file name and a full path. The path limit leaves room for a temporary file name.
_MAX_NAME_BYTES, _MAX_PATH_BYTES = 255, 4000
_INVALID_PATH_PATTERN = quoted(r"\x00|(?:\A|/)\.\./|(?:\A|/)\.{0,2}\z")
_PARENT_FOLDERS = "explode(transform(sequence(1, size(split(path, '/')) - 1), depth -> substring_index(path, '/', depth)))"


def write_texts(writes: DataFrame, base_dir: str) -> int:
    """Overwrite each `file_path` with its latest `file_text`. Rows with null text are ignored."""
    writes, path_mapping = writes.filter(
        "file_text IS NOT NULL"
    ), _get_path_mapping_table(writes.sparkSession, base_dir)
    new_paths = (
        writes.select("file_path")
        .distinct()
        .join(path_mapping.read(), "file_path", "left_anti")
    )
    added_paths = path_mapping.append(
        _resolve_path_conflicts(
            with_columns(new_paths, path=_normalize_path(base_dir)), path_mapping.read()
        )
    )
    if relocated_count := added_paths.filter("path LIKE 'relocated%'").count():
        log.warning(
            "%d texts cannot lie at their own paths; the table text_places lists them",
            relocated_count,
        )
    latest_writes = writes.groupBy("file_path").agg(
        *exprs("max_by(binary(file_text), struct(written_at, write_id)) AS content")
    )
    return write_files(latest_writes.join(path_mapping.read(), "file_path"), base_dir)


def _get_path_mapping_table(spark: SparkSession, base_dir: str) -> VersionedTable:
    return VersionedTable(
        Workspace.at(spark, base_dir), "text_places", "file_path STRING, path STRING"
    )


def _normalize_path(base_dir: str) -> str:
    """Return SQL for the normalized storage path of `file_path`, or null if it is invalid or too long."""
    segments = "filter(split(file_path, '/'), name -> name NOT IN ('', '.'))"
    is_too_long = f"""exists({segments}, name -> octet_length(name) > {_MAX_NAME_BYTES})
        OR octet_length(file_path) > {_MAX_PATH_BYTES - len(base_dir.encode())}"""
    return f"if(file_path RLIKE {_INVALID_PATH_PATTERN} OR {is_too_long}, NULL, concat_ws('/', 'texts', {segments}))"


def _resolve_path_conflicts(new_paths: DataFrame, stored_paths: DataFrame) -> DataFrame:
    """Assign a storage `path` to each new file, relocating those whose path is invalid or already taken.

    Stored files take precedence, then directories, then new files, preferring one whose path is already normalized.
    """
    files = with_columns(stored_paths, is_new="false").unionByName(
        with_columns(new_paths.dropna(), is_new="true")
    )
    priority = "struct(is_new, file_path != substr(path, length('texts/')), file_path) AS claim"
    candidates = files.selectExpr("path", priority).unionByName(
        files.selectExpr(f"{_PARENT_FOLDERS} AS path"), True
    )
    owners = candidates.groupBy("path").agg(
        *exprs("if(any(claim IS NULL), NULL, min(claim).file_path) AS owner")
    )
    parent_conflicts = new_paths.selectExpr(
        "file_path", f"{_PARENT_FOLDERS} AS path"
    ).join(stored_paths, "path", "left_semi")
    checked_paths = new_paths.join(owners, "path", "left").join(
        parent_conflicts.toDF("in_the_way", "file_path"), "file_path", "left"
    )
    is_available = "owner = file_path AND in_the_way IS NULL"
    return with_columns(
        checked_paths,
        path=f"if({is_available}, path, 'relocated_texts/' || sha2(file_path, 256))",
    )


def read_texts(paths: DataFrame, base_dir: str, missing_ok: bool = True) -> DataFrame:
    """Return the content and size of each distinct `file_path`.

    Missing files produce nulls and a warning, or raise `FileNotFoundError` if `missing_ok` is false.
    """
    path_mapping = _get_path_mapping_table(paths.sparkSession, base_dir).read()
    requested = with_columns(
        paths.select("file_path").distinct(), own_path=_normalize_path(base_dir)
    )
    # Externally written files are also read, unless the normalized path is mapped to a different `file_path`.
    resolved = requested.join(
        path_mapping.toDF("owner", "own_path"), "own_path", "left"
    ).join(path_mapping, "file_path", "left")
    files = read_files(
        resolved.selectExpr(
            "file_path", "nvl(path, nvl2(owner, NULL, own_path)) AS path"
        ),
        base_dir,
    )
    texts = materialize(
        files.selectExpr(
            "file_path",
            "content IS NOT NULL AS was_found",
            "string(content) AS file_text",
            "bigint(length(content)) AS byte_count",
        )
    )
    if missing_count := texts.filter("NOT was_found").count():
        if not missing_ok:
            raise FileNotFoundError(f"{missing_count} files do not exist in {base_dir}")
        log.warning("%d files do not exist in %s", missing_count, base_dir)
    return texts


@job
def text_write_read(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write text files, overwriting older content, and read each path back, tolerating missing files."""
    base_dir = (workspace or Workspace.scratch(spark)).root
    writes = read_table(spark, data_dir, "text_writes")
    write_texts(writes, base_dir)
    return read_texts(writes, base_dir)


@job
def file_line_count(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the text files and count the lines in each, excluding leading and trailing blank lines."""
    existing_files = text_write_read(spark, data_dir, workspace).filter("was_found")
    return existing_files.selectExpr(
        "file_path", f"{line_count('binary(file_text)')} AS line_count"
    )
