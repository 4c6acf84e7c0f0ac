"""Registry of runnable jobs, used by the CLI and the tests."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGE_FOLDER = Path(__file__).parent
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking `(spark, data_dir)` as a job under its own name.

    `data_dir` holds the input tables. Jobs that persist data also take a `workspace`, which
    defaults to a new scratch workspace.
    """
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Discover and return all batch and streaming jobs, keyed by name."""
    for subpackage in ("plans", "streaming"):
        for module in pkgutil.walk_packages(
            [str(_PACKAGE_FOLDER / subpackage)], f"{__package__}.{subpackage}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def load_reference_sql(function: Job) -> str | None:
    """Return the DuckDB reference query for a job's output, or None if the job has no SQL equivalent.

    The query is read from `sql/<job>.sql` next to the job's module. A `{{name}}` placeholder includes `name.sql`.
    """
    path = Path(inspect.getfile(function)).parent / "sql" / f"{function.__name__}.sql"
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    def resolve_include(match: re.Match) -> str:
        (include_path,) = _PACKAGE_FOLDER.rglob(f"{match[1]}.sql")
        return f"(\n{_expand_includes(include_path)})"

    return re.sub(r"\{\{(\w+)\}\}", resolve_include, path.read_text(encoding="utf-8"))
