"""Expressions that classify and identify contributions by activity type, commit ids, URL and attributes."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, from_json, lit, substring_index, when

# The activity types that count as contributions.
COMMIT_TYPES = ("authored-commit", "committed-commit", "co-authored-commit")
ISSUE_TYPES = ("issues-opened", "issues-closed", "issue-comment")
PULL_REQUEST_TYPES = (
    "pull_request-opened",
    "pull_request-closed",
    "pull_request-merged",
)
REVIEW_COMMENT_TYPES = ("pull_request-comment", "pull_request-review-thread-comment")
REVIEW_TYPES = ("pull_request-reviewed", *REVIEW_COMMENT_TYPES)
CONTRIBUTION_TYPES = (*COMMIT_TYPES, *ISSUE_TYPES, *PULL_REQUEST_TYPES, *REVIEW_TYPES)

# Parser options that enforce standard JSON and lift the size limits.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}

# Randomly generated on every run so that it cannot collide with stored data.
_END_SENTINEL = uuid.uuid4().hex


def is_commit() -> Column:
    """Return whether the activity is authoring, committing or co-authoring a commit."""
    return col("type").isin(*COMMIT_TYPES)


def activity_key() -> Column:
    """Return the deduplication key: the commit hash for commit activities, otherwise the activity id."""
    return (
        when(col("type") == "authored-commit", col("source_id"))
        .when(is_commit(), col("source_parent_id"))
        .otherwise(col("id"))
    )


def url_key(url: Column | str = "url") -> Column:
    """Strip the URL's ``#`` fragment to get a key shared by all events of an issue or pull request."""
    return substring_index(url, "#", 1)


def on_main_branch(attributes: Column | str = "attributes") -> Column:
    """Return whether ``attributes`` is a JSON object whose ``isMainBranch`` is ``true`` or ``"true"``. Never null.

    The parser ignores trailing content after a complete value. To detect it, the input is wrapped in an array and
    is valid only if the second and final element is the sentinel. For duplicate keys, the last value is used.
    """
    wrapped_json = concat(
        lit("["), attributes, lit(f',{{"isMainBranch":"{_END_SENTINEL}"}}]')
    )
    flags = from_json(
        wrapped_json, "array<struct<isMainBranch: string>>", _STRICT_JSON_OPTIONS
    )["isMainBranch"]
    return flags.eqNullSafe(lit(["true", _END_SENTINEL]))
