"""Batch and streaming readers for the input tables, using their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from string import whitespace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from metricboard.errors import DataError, SchemaError, SettingError
from metricboard.functions.literals import timestamp_literal
from metricboard.functions.text import mask_sql_comments_and_quotes
from metricboard.session import hint_hash_join, size_session_for_input
from metricboard.sources import schemas
from metricboard.sources.files import get_input_bytes

# The fact table and its two dimensions.
CORE_TABLES = ("activities", "members", "subprojects")


class Sources:
    """Input tables by name, read from ``<location>/<name>.parquet`` unless overridden with a DataFrame."""

    def __init__(
        self, spark: SparkSession, location: str | None = None, **tables: DataFrame
    ) -> None:
        self.spark = spark
        self._location = location
        self._given = tables

    @property
    def activities(self) -> DataFrame:
        """The activities fact table, with one row per recorded event."""
        return self.table("activities")

    @property
    def members(self) -> DataFrame:
        """The members dimension, with one row per person or bot."""
        return self.table("members")

    @property
    def subprojects(self) -> DataFrame:
        """The subprojects dimension, with one row per segment. Segments that share a slug form a project."""
        return self.table("subprojects")

    def table(self, name: str) -> DataFrame:
        """Return an input table by name."""
        if name in self._given:
            return self._given[name]
        return self.spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
            self._path(name)
        )

    def stream(self, name: str, *, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a file stream, or return its streaming override if one was provided."""
        if name in self._given and self._given[name].isStreaming:
            return self._given[name]
        reader = self.spark.readStream.schema(schemas.SCHEMAS_BY_TABLE[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A streaming source path must be a directory or a glob. This glob matches a single file or a directory.
        return reader.parquet(self._path(f"{{{name}}}"))

    def replace(self, **tables: DataFrame) -> Sources:
        """Return a copy of these sources with the given tables overridden."""
        return Sources(self.spark, self._location, **{**self._given, **tables})

    def sized(self) -> Sources:
        """Return a copy of these sources with shuffle partitions scaled to the core tables' file size.

        For large inputs, ``spark`` is a cloned session. DataFrame overrides stay bound to their original session.
        If there are no overrides, ``members`` and ``subprojects`` use hash joins to avoid sorting the activities.
        """
        file_bytes = sum(get_input_bytes(self.table(name)) for name in CORE_TABLES)
        sources_cls = Sources if self._given else _SizedSources
        return sources_cls(
            size_session_for_input(self.spark, file_bytes),
            self._location,
            **self._given,
        )

    def as_of(self, as_of_time: datetime) -> Sources:
        """Return the sources as of ``as_of_time``, ignoring later activity inserts and deletes."""
        return self.replace(activities=activities_as_of(self.activities, as_of_time))

    def query(self, sql: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run a user-supplied SQL query on the input tables, binding ``:name`` markers to ``parameters``.

        The SQL is wrapped in a subquery, so it cannot be a command. No temporary views are left in the session.
        """
        available_tables = {
            *self._given,
            *(schemas.SCHEMAS_BY_TABLE if self._location else ()),
        }
        tables = {
            name: self.table(name)
            for name in sorted(available_tables & set(re.findall(r"\w+", sql.lower())))
        }
        statement = f"SELECT * FROM (\n{sql[: len(mask_sql_comments_and_quotes(sql).rstrip(f';{whitespace}'))]}\n)"
        if tables:
            ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
            statement = f"WITH {ctes} " + statement.replace("{", "{{").replace(
                "}", "}}"
            )
        return self.spark.sql(statement, args=dict(parameters or {}), **tables)

    def check_columns(self, *table_names: str) -> None:
        """Raise ``SchemaError`` if a declared column is missing from a table or has a different type.

        A plain read does not detect a missing column, because Spark fills it with nulls.
        """
        for name in table_names or CORE_TABLES:
            df = (
                self._given[name]
                if name in self._given
                else self.spark.read.parquet(self._path(name))
            )
            actual_types = dict(df.dtypes)
            for field in StructType.fromDDL(schemas.SCHEMAS_BY_TABLE[name]):
                expected_type = field.dataType.simpleString()
                if field.name not in actual_types:
                    raise SchemaError(f"{name} has no column {field.name}")
                if actual_types[field.name] != expected_type:
                    raise SchemaError(
                        f"{name}.{field.name} is {actual_types[field.name]}, not {expected_type}"
                    )

    def check_ids(self) -> None:
        """Raise ``DataError`` if the fact table or a dimension has a null or duplicate id."""
        id_dfs = (
            self.table(name).select(lit(name).alias("table"), "id")
            for name in CORE_TABLES
        )
        id_counts = reduce(DataFrame.union, id_dfs).groupBy("table", "id").count()
        violation = id_counts.where(col("id").isNull() | (col("count") > 1)).first()
        if violation is not None:
            problem = (
                "a null id"
                if violation.id is None
                else f"the id {violation.id!r} {violation['count']} times"
            )
            raise DataError(f"{violation.table} has {problem}")

    def _path(self, name: str) -> str:
        if self._location is None:
            raise SettingError(f"no location was given to read {name} from")
        return f"{self._location}/{name}.parquet"


class _SizedSources(Sources):
    """File-backed sources with enough shuffle partitions for each dimension partition to fit in task memory."""

    @property
    def members(self) -> DataFrame:
        return hint_hash_join(super().members)

    @property
    def subprojects(self) -> DataFrame:
        return hint_hash_join(super().subprojects)


def activities_as_of(activities: DataFrame, as_of_time: datetime) -> DataFrame:
    """Return activities created before ``as_of_time``, with ``deleted_at`` null unless it is also before that time."""
    cutoff = timestamp_literal(as_of_time)
    deleted_at_as_of = when(col("deleted_at") < cutoff, col("deleted_at"))
    return activities.where(col("created_at") < cutoff).withColumn(
        "deleted_at", deleted_at_as_of
    )
