"""String helpers. Blank means empty or only spaces, and trimming removes only spaces."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    sha2,
    substring,
    transform,
    translate,
    trim,
    when,
)

_SQL_COMMENT_OR_QUOTE = re.compile(
    r"""(--[^\n]*|/\*.*?\*/)|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`""", re.DOTALL
)


def has_text(text: Column | str) -> Column:
    """Return whether ``text`` is neither null nor blank. The result is never null."""
    return coalesce(trim(text) != "", lit(False))


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches ``pattern``. A trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def clean_items(items: Column | str) -> Column:
    """Trim and deduplicate array items, dropping null and blank ones."""
    return array_distinct(
        F.filter(transform(items, lambda item: trim(item)), lambda item: item != "")
    )


def parse_list_setting(items: str | Iterable[str | None] | None) -> tuple[str, ...]:
    """Parse a setting given as a comma-separated string or a sequence, using the same rules as ``clean_items``."""
    if isinstance(items, str):
        items = items.split(",")
    trimmed = (item.strip(" ") for item in items or () if item is not None)
    return tuple(dict.fromkeys(item for item in trimmed if item))


def project_key(slug: Column | str) -> Column:
    """Normalize a slug for use in a table name by lowercasing it and replacing ``-`` with ``_``."""
    return translate(lower(slug), "-", "_")


def safe_directory_name(name: Column) -> Column:
    """Return ``name`` if it is safe on all file systems, otherwise a sanitized prefix plus a hash for uniqueness."""
    prefix = substring(regexp_replace(name, "[^a-z0-9_]", "_"), 1, 60)
    return when(matches(name, "[a-z0-9_]{1,160}"), name).otherwise(
        concat_ws("-", prefix, sha2(name, 256))
    )


def mask_sql_comments_and_quotes(sql: str) -> str:
    """Mask SQL comments with spaces and quoted text with single quotes, preserving the statement's length."""
    return _SQL_COMMENT_OR_QUOTE.sub(
        lambda match: (" " if match[1] else "'") * len(match[0]), sql
    )
