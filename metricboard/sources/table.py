"""A Parquet table that jobs update with Spark's partition overwrite.

Data is stored as plain partitioned Parquet in ``<path>/data``. The schema is stored in ``<path>/schema.json``,
because partition type inference would otherwise parse a value such as ``time_range=7d`` as a number.

Overwrites are not atomic, so the affected partitions are backed up first. If a write is interrupted,
readers use the backup and the next writer restores it. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, concat_ws, expr, inline, lit
from pyspark.sql.types import StringType, StructType

from metricboard.errors import SchemaError
from metricboard.session import checkpoint, run_concurrently, with_known_size
from metricboard.sources.files import Directory

BUCKET_COLUMN = "hash_bucket"
DEFAULT_BUCKETS = 8

_SCHEMA_FILE = "schema.json"
_BACKUP_PREFIX = "backup-"
_BACKUP_MANIFEST_FILE = "backup.json"
_RESTORED_MARKER_FILE = "restored"

# Hive-style partition paths: the placeholder for an empty value, and the characters escaped as %XX.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")

# The partition column values that identify one partition, as strings.
Partition = tuple[str, ...]


@dataclass(frozen=True)
class TableLayout:
    """A table's key and physical layout.

    ``partition_by`` lists the partition columns, which must not be null. Any that also appear in
    ``derived`` are computed at write time. ``bucket_by`` adds a final partition level based on the hash
    of a column, so that updating a few of its values leaves most files untouched.

    ``sort_by`` clusters rows across the files of a partition, so that lookups can skip most files using
    Parquet statistics. Columns in ``indexed`` get Bloom filters, which enable data skipping for point
    lookups that do not filter on the leading sort columns.
    """

    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    indexed: tuple[str, ...] = ()
    bucket_by: str | None = None


@dataclass(frozen=True)
class _Backup:
    """A snapshot of ``partitions`` (the whole table if None) taken before a write that has not completed."""

    folder: Directory
    description: dict
    partitions: set[Partition] | None
    rows: DataFrame


class Table:
    """A Parquet table at ``path``, created on first write.

    Unless ``buckets`` is set, an existing table keeps its bucket count and a new table uses ``DEFAULT_BUCKETS``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self._folder = Directory(spark, path)
        self._wanted_buckets = buckets
        self.data_path = f"{self._folder.path}/data"
        if layout.bucket_by:
            derived = {**layout.derived, BUCKET_COLUMN: self._bucket}
            layout = replace(
                layout,
                partition_by=(*layout.partition_by, BUCKET_COLUMN),
                derived=derived,
            )
        self.layout = layout

    def exists(self) -> bool:
        """Return whether the table's first write has completed."""
        return self._folder.read_text(_SCHEMA_FILE) is not None

    def has_layout(self) -> bool:
        """Return whether the stored partition columns and bucket count match the configured layout."""
        return self._fits(self._description())

    def read(
        self, *, near: DataFrame | None = None, with_derived: bool = False
    ) -> DataFrame:
        """Read the table as of the last completed write.

        Pass ``near`` to list and read only the partitions that its rows belong to. Set ``with_derived`` to
        include the derived columns, which can be filtered on for partition pruning.
        """
        backup = self._unfinished_write()
        metadata = backup.description if backup else self._description()
        if backup is None:
            can_prune = near is not None and self._fits(metadata)
            df = self._scan(
                metadata,
                (
                    _collect_partitions(self._derive(near), metadata)
                    if can_prune
                    else None
                ),
            )
        elif backup.partitions is None:
            df = backup.rows
        else:
            in_dirty_partition = concat_ws("\0", *metadata["partition_by"]).isin(
                list(map("\0".join, backup.partitions))
            )
            df = (
                self._scan(metadata).where(~in_dirty_partition).unionByName(backup.rows)
            )
        return df if with_derived else df.drop(*self.layout.derived)

    def read_for_update(self, *, near: DataFrame | None = None) -> DataFrame | None:
        """Roll back any interrupted write and read the table. Return None if it does not exist yet."""
        return self.read(near=near) if self._is_ready() else None

    def stream(self) -> DataFrame:
        """Read the table as a stream. The table must be append-only."""
        return self.spark.readStream.schema(_parse_schema(self._description())).parquet(
            self.data_path
        )

    def overwrite(self, df: DataFrame) -> None:
        """Replace the entire table with ``df``, regardless of its existing schema and layout."""
        self._check_layout(df)
        if not self._is_ready():
            self._create(df)
        else:
            checkpointed_df = checkpoint(df)
            self._replace(None, lambda existing_df: checkpointed_df)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without checking for duplicate keys."""
        if not self._is_ready():
            self._create(df)
        else:
            self._check_fit(df)
            self._add(df)

    def upsert(self, df: DataFrame) -> None:
        """Insert ``df``, replacing existing rows with the same key. A key must not move between partitions."""
        if not self._is_ready():
            self._create(df)
        else:
            df = checkpoint(df)
            self._exchange(df, self._derive(df), self.layout.key)

    def update(
        self,
        *,
        insert: DataFrame | None = None,
        delete: DataFrame | None = None,
        delete_by: Sequence[str] = (),
    ) -> None:
        """Delete the rows that match ``delete`` by key and add the rows of ``insert`` in a single write.

        Only affected partitions are listed and rewritten. If there is nothing to delete, files are just appended.
        ``delete`` may be a query on this table, but ``insert`` must not be. ``insert`` is evaluated more than
        once, so checkpoint it unless it is a plain scan.

        ``delete_by`` lists columns to match on instead of the key, so that one row of ``delete`` can match many
        rows. These columns must determine a row's partition.
        """
        if not self._is_ready():
            if insert is not None:
                self._create(insert)
            return
        delete_df = self._derive(self._no_rows() if delete is None else delete)
        join_keys = delete_by or self.layout.key
        delete_df = with_known_size(
            delete_df.select(*dict.fromkeys((*join_keys, *self.layout.partition_by)))
        )
        self._exchange(
            self._no_rows() if insert is None else insert, delete_df, join_keys
        )

    def _exchange(
        self, insert: DataFrame, delete_df: DataFrame, join_keys: Sequence[str]
    ) -> None:
        self._check_fit(insert)
        join_condition = expr(
            " AND ".join(
                f"old.{name} <=> doomed.{name}"
                for name in map(_quote_identifier, join_keys)
            )
        )
        partition_expr = _partition(self.layout.partition_by)
        partition_ops_df = delete_df.select(partition_expr, lit(False)).union(
            self._derive(insert).select(partition_expr, lit(True))
        )
        partition_ops = [
            (tuple(values), is_insert)
            for values, is_insert in partition_ops_df.distinct().collect()
        ]
        insert_partitions, delete_partitions = (
            {partition for partition, is_insert in partition_ops if is_insert == flag}
            for flag in (True, False)
        )
        partitions = (
            insert_partitions | delete_partitions if self.layout.partition_by else None
        )

        def apply_changes(existing_df: DataFrame) -> DataFrame:
            return (
                existing_df.alias("old")
                .join(delete_df.alias("doomed"), join_condition, "left_anti")
                .unionByName(insert)
            )

        if delete_partitions:
            self._replace(partitions, apply_changes, filled=insert_partitions)
        elif insert_partitions:
            with self._backed_up(partitions):
                self._add(insert)

    def _add(self, df: DataFrame) -> None:
        self._writer(df.select(*map(_quote_identifier, self._no_rows().columns))).mode(
            "append"
        ).parquet(self.data_path)

    def _create(self, df: DataFrame) -> None:
        """Create the table from ``df``.

        An empty schema file is written first as a marker, so that existing files are overwritten only if they
        belong to a partially created table.
        """
        self._check_layout(df)
        if self._folder.has("data") and not self._folder.has(_SCHEMA_FILE):
            raise SchemaError(f"{self.data_path} holds files that are not a table's")
        self._folder.write_text(_SCHEMA_FILE, "")
        self._write(self._writer(df), self._describe(df), None)

    def _replace(
        self,
        partitions: set[Partition] | None,
        transform: Callable[[DataFrame], DataFrame],
        filled: Collection[Partition] = (),
    ) -> None:
        """Back up ``partitions`` (the whole table if None) and overwrite them with ``transform`` applied to their rows.

        Partitions in ``filled`` are known to be non-empty afterwards, so they skip the empty-partition check.
        """
        with self._backed_up(partitions) as existing_df:
            updated_df = transform(existing_df)
            emptied_partitions = partitions and partitions.difference(filled)
            if emptied_partitions:
                emptied_partitions -= _collect_partitions(
                    self._derive(updated_df), self._description()
                )
            self._write(
                self._writer(updated_df), self._describe(updated_df), emptied_partitions
            )

    @contextmanager
    def _backed_up(self, partitions: set[Partition] | None) -> Iterator[DataFrame]:
        """Back up ``partitions`` (the whole table if None) and yield the copy. Readers use it until the block succeeds."""
        metadata = self._description()
        existing_df = self._scan(metadata, partitions)
        with self._folder.temporary_subfolder(
            _BACKUP_PREFIX, _BACKUP_MANIFEST_FILE
        ) as backup_dir:
            existing_df.write.parquet(f"{backup_dir.path}/rows")
            manifest = {
                "table": metadata,
                "partitions": partitions and sorted(partitions),
            }
            backup_dir.write_text(_BACKUP_MANIFEST_FILE, json.dumps(manifest))
            yield self.spark.read.schema(existing_df.schema).parquet(
                f"{backup_dir.path}/rows"
            ).drop(*self.layout.derived)

    def _is_ready(self) -> bool:
        """Roll back any interrupted write and return whether the table exists.

        The backup is marked as restored and left for manual cleanup.
        """
        if backup := self._unfinished_write():
            emptied_partitions = (
                backup.partitions
                and backup.partitions
                - _collect_partitions(backup.rows, backup.description)
            )
            self._write(
                backup.rows.write.partitionBy(*backup.description["partition_by"]),
                backup.description,
                emptied_partitions,
            )
            backup.folder.write_text(
                _RESTORED_MARKER_FILE,
                "This backup has been restored and can be removed.\n",
            )
        return self.exists()

    def _unfinished_write(self) -> _Backup | None:
        for backup_dir in self._folder.subfolders(f"{_BACKUP_PREFIX}*"):
            manifest_json = backup_dir.read_text(_BACKUP_MANIFEST_FILE)
            if manifest_json is not None and not backup_dir.has(_RESTORED_MARKER_FILE):
                metadata, partitions = (
                    json.loads(manifest_json)[key] for key in ("table", "partitions")
                )
                backup_df = self.spark.read.schema(_parse_schema(metadata)).parquet(
                    f"{backup_dir.path}/rows"
                )
                return _Backup(
                    backup_dir,
                    metadata,
                    partitions and set(map(tuple, partitions)),
                    backup_df,
                )
        return None

    def _write(
        self,
        writer: DataFrameWriter,
        metadata: dict,
        emptied_partitions: Collection[Partition] | None,
    ) -> None:
        """Run a dynamic partition overwrite and truncate ``emptied_partitions``.

        If ``emptied_partitions`` is None, overwrite the whole table and its metadata instead.
        """
        writer = writer.mode("overwrite")
        if emptied_partitions is None:
            writer.option("partitionOverwriteMode", "static").parquet(self.data_path)
            self._folder.write_text(_SCHEMA_FILE, json.dumps(metadata))
            return
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.data_path)
        if paths := self._existing_folders(metadata, emptied_partitions):
            empty_df = self._scan(metadata, ()).drop(*metadata["partition_by"])
            run_concurrently(
                self.spark,
                lambda path: empty_df.write.mode("overwrite").parquet(path),
                paths,
            )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer for ``df`` that writes one file per small partition and splits large ones across tasks."""
        df, layout = self._derive(df), self.layout
        if layout.sort_by:
            sort_columns = [
                _quote_identifier(name)
                for name in dict.fromkeys((*layout.partition_by, *layout.sort_by))
            ]
            df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        else:
            df = df.hint("rebalance", *layout.partition_by)
        options = {
            f"parquet.bloom.filter.enabled#{name}": True for name in layout.indexed
        }
        options["parquet.bloom.filter.adaptive.enabled"] = True
        return df.write.options(**options).partitionBy(*layout.partition_by)

    def _scan(
        self, metadata: dict, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read ``partitions``, or the whole table if None."""
        schema = _parse_schema(metadata)
        paths = (
            [self.data_path]
            if partitions is None
            else self._existing_folders(metadata, partitions)
        )
        if not paths:
            return self.spark.range(0).select(inline(array(lit(None).cast(schema))))
        # Spark treats paths as globs, and "}" is the only glob character left unescaped in partition names.
        patterns = (path.replace("}", r"\}") for path in paths)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.data_path)
            .parquet(*patterns)
        )
        # Spark moves partition columns to the end and reads empty-string partition values back as null.
        string_partition_columns = [
            _quote_identifier(name)
            for name in metadata["partition_by"]
            if schema[name].dataType == StringType()
        ]
        select_exprs = (
            (
                f"coalesce({name}, '') AS {name}"
                if name in string_partition_columns
                else name
            )
            for name in map(_quote_identifier, schema.names)
        )
        return df.selectExpr(*select_exprs)

    def _no_rows(self) -> DataFrame:
        return self._scan(self._description(), ()).drop(*self.layout.derived)

    def _existing_folders(
        self, metadata: dict, partitions: Collection[Partition]
    ) -> list[str]:
        relative_paths = (
            "/".join(
                ["data", *map(_format_partition_dir, metadata["partition_by"], values)]
            )
            for values in partitions
        )
        return [
            f"{self._folder.path}/{path}"
            for path in sorted(relative_paths)
            if self._folder.has(path)
        ]

    def _description(self) -> dict:
        metadata_json = self._folder.read_text(_SCHEMA_FILE)
        if metadata_json is None:
            raise FileNotFoundError(f"there is no table at {self._folder.path}")
        return json.loads(metadata_json)

    def _describe(self, df: DataFrame) -> dict:
        schema = self._derive(df).schema.jsonValue()
        return {
            "schema": schema,
            "partition_by": list(self.layout.partition_by),
            "buckets": self._buckets,
        }

    def _derive(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: build_column() for name, build_column in self.layout.derived.items()}
        )

    def _bucket(self) -> Column:
        return expr(
            f"pmod(xxhash64({_quote_identifier(self.layout.bucket_by)}), {self._buckets})"
        )

    @cached_property
    def _buckets(self) -> int | None:
        if not self.layout.bucket_by:
            return None
        return (
            self._wanted_buckets
            or (self.exists() and self._description().get("buckets"))
            or DEFAULT_BUCKETS
        )

    def _fits(self, metadata: dict) -> bool:
        stored_layout = (tuple(metadata["partition_by"]), metadata.get("buckets"))
        return stored_layout == (self.layout.partition_by, self._buckets)

    def _check_layout(self, df: DataFrame) -> None:
        layout = self.layout
        missing_columns = {*layout.key, *layout.partition_by, *layout.sort_by} - {
            *df.columns,
            *layout.derived,
        }
        if missing_columns:
            raise SchemaError(
                f"the table has no column {', '.join(sorted(missing_columns))} to be laid out by"
            )

    def _check_fit(self, df: DataFrame) -> None:
        metadata = self._description()
        if not self._fits(metadata):
            raise SchemaError(
                f"{self._folder.path} has another layout; rebuild it to change that"
            )
        stored_dtypes = {
            (column.name, column.dataType.simpleString())
            for column in _parse_schema(metadata)
        }
        mismatched_columns = sorted(
            {name for name, _ in stored_dtypes ^ set(self._derive(df).dtypes)}
        )
        if mismatched_columns:
            raise SchemaError(
                f"{self._folder.path} differs in {', '.join(mismatched_columns)}; rebuild it to change that"
            )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _parse_schema(metadata: dict) -> StructType:
    return StructType.fromJson(metadata["schema"])


def _partition(partition_columns: Collection[str]) -> Column:
    return array(
        *(
            expr(f"coalesce(CAST({_quote_identifier(name)} AS string), '')")
            for name in partition_columns
        )
    ).cast("array<string>")


def _collect_partitions(df: DataFrame, metadata: dict) -> set[Partition]:
    """Collect the distinct partition values of ``df``. Only one small tuple per partition reaches the driver."""
    return {
        tuple(values)
        for (values,) in df.select(_partition(metadata["partition_by"]))
        .distinct()
        .collect()
    }


def _format_partition_dir(column: str, value: str) -> str:
    return f"{column}={_PARTITION_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value) or _HIVE_DEFAULT_PARTITION}"
