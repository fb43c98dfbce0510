"""Registry of jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reeltally.plans.estimates import jobs as estimates
from reeltally.plans.learning import jobs as learning
from reeltally.plans.movies import jobs as movies
from reeltally.plans.reports import jobs as reports
from reeltally.plans.streams import jobs as streams
from reeltally.plans.tables import checks, files, updates
from reeltally.plans.tags import jobs as tags
from reeltally.plans.topics import decoding, health, publishing
from reeltally.plans.users import jobs as users

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    publishing,
    decoding,
    health,
    reports,
    files,
    updates,
    checks,
    movies,
    tags,
    users,
    streams,
    estimates,
    learning,
)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Job] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
