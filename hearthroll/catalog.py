"""Registry of jobs that run on a directory of register tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from hearthroll.storage.workspace import keeps_only_result

JobFunction = Callable[..., DataFrame]

_JOB_PACKAGE_NAMES = ("hearthroll.plans", "hearthroll.streaming")
_SHARED_VIEWS_PATH = Path(__file__).parent / "plans" / "register_views.sql"
_job_registry: dict[str, JobFunction] = {}


def job(function: JobFunction) -> JobFunction:
    """Register a ``(spark, data_dir)`` function as a job under its own name. The job cleans up its staged data."""
    _job_registry[function.__name__] = keeps_only_result(function)
    return _job_registry[function.__name__]


def get_all_jobs() -> dict[str, JobFunction]:
    """Discover and return all jobs, keyed and sorted by name."""
    for package_name in _JOB_PACKAGE_NAMES:
        package = importlib.import_module(package_name)
        for module in pkgutil.walk_packages(package.__path__, f"{package_name}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))


def get_job_options(function: JobFunction) -> dict[str, object]:
    """Return the job's parameters after ``spark`` and ``data_dir``, mapped to their defaults."""
    return {
        param.name: param.default
        for param in list(inspect.signature(function).parameters.values())[2:]
    }


def load_reference_sql(function: JobFunction) -> str | None:
    """Load the job's DuckDB reference query, or return None if the job has no SQL equivalent.

    The query is stored next to the job's module, in a file named after the job. It is an independent
    implementation to test against, and may use the views in ``register_views.sql``.
    """
    path = Path(inspect.getfile(inspect.unwrap(function))).with_name(
        f"{function.__name__}.sql"
    )
    if not path.exists():
        return None
    views_sql = _SHARED_VIEWS_PATH.read_text("utf-8")
    query_sql = path.read_text("utf-8")
    return f"{views_sql}SELECT * FROM (\n{query_sql})"
