"""Registry of all jobs by name, used by the CLI and for job discovery."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from touchline.plans import (
    audits,
    boards,
    budget,
    estimates,
    extraction,
    files,
    ingestion,
    maintenance,
    predictions,
    recovery,
    stages,
    standings,
    usage,
)
from touchline.streaming import history, live, monitoring, replays, scoreboards

_BATCH_MODULES = (
    files,
    ingestion,
    maintenance,
    budget,
    audits,
    extraction,
    recovery,
    boards,
    standings,
    usage,
    estimates,
)
_JOB_MODULES = (
    *_BATCH_MODULES,
    predictions,
    stages,
    history,
    scoreboards,
    monitoring,
    live,
    replays,
)

# A job is any public function defined in one of these modules whose first parameter is named `spark`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and next(iter(inspect.signature(function).parameters)) == "spark"
}
