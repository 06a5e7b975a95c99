"""Metric definitions: the activity filters and deduplication key of each metric."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column

from metricboard.functions.activity import (
    COMMIT_TYPES,
    CONTRIBUTION_TYPES,
    REVIEW_COMMENT_TYPES,
)


@dataclass(frozen=True, eq=False)
class Metric:
    """A distinct count of non-null ``key`` values over activities that match ``types`` and ``where``.

    ``key`` and ``where`` are Columns or SQL expressions evaluated per activity. Besides the activity's own
    columns they can use ``is_commit``, ``on_main_branch`` (true only for commits), ``activity_key`` and
    ``url_key``; see ``metricboard.functions.activity``. ``types`` is pushed down to the scan; None allows any type.
    """

    name: str
    key: Column | str
    types: tuple[str, ...] | None = None
    where: Column | str = "true"


ACTIVITIES = Metric(
    "activities",
    "activity_key",
    CONTRIBUTION_TYPES,
    where="on_main_branch OR NOT is_commit",
)
COMMITS = Metric("commits", "activity_key", COMMIT_TYPES, where="on_main_branch")
ISSUES_OPENED = Metric("issues-opened", "url_key", ("issues-opened",))
ISSUES_CLOSED = Metric("issues-closed", "url_key", ("issues-closed",))
PRS_OPENED = Metric("prs-opened", "url_key", ("pull_request-opened",))
PRS_CLOSED = Metric("prs-closed", "url_key", ("pull_request-closed",))
PRS_MERGED = Metric("prs-merged", "url_key", ("pull_request-merged",))
PR_REVIEWS = Metric("pr-reviews", "url_key", ("pull_request-reviewed",))
PR_COMMENTS = Metric("pr-comments", "id", REVIEW_COMMENT_TYPES)

STANDARD_METRICS = (
    ACTIVITIES,
    COMMITS,
    ISSUES_OPENED,
    ISSUES_CLOSED,
    PRS_OPENED,
    PRS_CLOSED,
    PRS_MERGED,
    PR_REVIEWS,
    PR_COMMENTS,
)
METRICS_BY_NAME = {metric.name: metric for metric in STANDARD_METRICS}
METRIC_NAMES = tuple(METRICS_BY_NAME)
