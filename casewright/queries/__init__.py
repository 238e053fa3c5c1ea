"""Job entry points. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write files also accept ``output``. If it is omitted, files are written to a new folder under
``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from casewright.queries import analyses, cases, deliveries, drafts, reports, streams

# These jobs fail unless a language model is passed in or configured in the session.
JOBS_REQUIRING_MODEL = ("hosted_model_narratives", "second_model_review")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in (deliveries, cases, analyses, reports, drafts, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
