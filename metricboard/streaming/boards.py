"""Incrementally update an entry's result table from the change feed, recomputing only affected contexts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_date

from metricboard.columns import CONTEXT_COLUMNS, IDENTITY_COLUMNS, SCOPE_COLUMNS
from metricboard.errors import SettingError
from metricboard.functions.literals import as_utc
from metricboard.metrics import Metric
from metricboard.operators.calendar import Period
from metricboard.operators.changes import (
    get_invalid_changes,
    upsert_activities,
    get_latest_changes,
)
from metricboard.operators.facts import Audience, attribute_activities, with_metric_keys
from metricboard.operators.filters import filter_projects
from metricboard.operators.periods import PeriodMask
from metricboard.plans.entry import Entry, Output, Workload
from metricboard.plans.ingest import rejected_changes
from metricboard.plans.refresh import refresh
from metricboard.session import checkpoint, with_known_size
from metricboard.sources.inputs import Sources
from metricboard.sources.table import TableLayout
from metricboard.sources.warehouse import CHANGE_LAYOUT, Warehouse
from metricboard.streaming.runner import run_available_now

_BY_SEGMENT_LAYOUT = TableLayout(
    ("id",), sort_by=("segment_id", "ts"), bucket_by="segment_id"
)
_BY_ID_LAYOUT = TableLayout(("id",), bucket_by="id")

# Hashed into the index table names so that an index with a different schema is never read.
_INDEX_FORMAT_VERSION = 2


def find_affected_contexts(facts: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return the contexts whose period or comparison window contains any of the given contributions."""
    mask = PeriodMask(periods, compare=True)
    scope_periods = mask.unfold(
        mask.tag(facts).groupBy(*SCOPE_COLUMNS).agg(mask.union().alias("mask"))
    )
    return scope_periods.where(mask.in_period() | mask.in_comparison()).select(
        *CONTEXT_COLUMNS
    )


def follow_changes(
    sources: Sources,
    warehouse: Warehouse,
    entry: Entry,
    now: datetime,
    *,
    files_per_batch: int | None = None,
    reload: bool = False,
) -> None:
    """Backfill the entry's missing results as of ``now``, then apply new records from the change feed.

    Source activities are loaded once into a narrow index, and later updates come only from the feed. Set
    ``reload`` to rebuild the index. Each batch reads only the index buckets for its ids and projects.

    Batches never rewrite the index. The latest change per activity is stored in a separate table and merged
    on read. That table is written after the leaderboards, so a partially failed batch is reprocessed, and
    replaying a completed batch yields no new changes.
    """
    if entry.output is Output.SQL:
        raise SettingError(
            "there is no telling which contexts of a SQL metric a change touches"
        )
    workload = Workload(sources, entry, as_utc(now)).checked()
    audience = Audience(entry.tenant_id, entry.bots)
    changes_table = warehouse.table(f"{entry.name}_changed_activities", CHANGE_LAYOUT)
    index = _ActivityIndex(
        warehouse, entry.name, list(workload.metrics.values()), audience
    )
    if reload or not index.by_id.exists():
        index.load(sources.activities)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        rejected_changes(warehouse).upsert(get_invalid_changes(batch))
        applied_changes = changes_table.read_for_update()
        new_changes = get_latest_changes(batch)
        if applied_changes is not None:
            is_stale = expr("new.id = old.id AND new.change_id <= old.change_id")
            new_changes = new_changes.alias("new").join(
                applied_changes.alias("old"), is_stale, "left_anti"
            )
        new_changes = with_known_size(new_changes)
        if new_changes.isEmpty():
            return
        changed_ids = new_changes.select("id")
        versions = index.places(changed_ids, applied_changes).unionByName(
            _select_context_columns(index.keyed(new_changes))
        )
        versions = attribute_activities(versions, sources, audience)
        affected_contexts = checkpoint(
            find_affected_contexts(versions, workload.periods)
        )

        segments = filter_projects(sources.subprojects, affected_contexts).selectExpr(
            "id AS segment_id"
        )
        latest_changes = (
            new_changes
            if applied_changes is None
            else upsert_activities(applied_changes, new_changes)
        )
        updated_activities = index.overlay(
            index.by_segment.read(near=segments), latest_changes
        )
        forced_entry = replace(entry, force=True, merge=False, delete_keys=None)
        refresh(
            sources,
            warehouse,
            forced_entry,
            now,
            only=affected_contexts,
            keyed=updated_activities,
        )
        changes_table.update(
            insert=new_changes,
            delete=(
                None
                if applied_changes is None
                else applied_changes.join(changed_ids, "id", "left_semi")
            ),
        )

    refresh(
        sources,
        warehouse,
        entry,
        now,
        keyed=index.overlay(index.by_segment.read(), changes_table.read_for_update()),
    )
    change_feed = sources.stream("activity_changes", files_per_batch=files_per_batch)
    run_available_now(change_feed, process_batch, warehouse, f"{entry.name}_changes")


class _ActivityIndex:
    """A narrow projection of the activities that an entry's leaderboards need.

    ``by_segment`` stores the rows bucketed by segment, and ``by_id`` stores their context columns for lookup
    by id. Table names include a hash of the tenant and metrics, so changing either creates a new index.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        entry_name: str,
        metrics: Sequence[Metric],
        audience: Audience,
    ) -> None:
        self._metrics, self._audience = metrics, audience
        signature = repr((_INDEX_FORMAT_VERSION, audience.tenant_id, metrics))
        table_prefix = (
            f"{entry_name}_facts_{sha256(signature.encode()).hexdigest()[:12]}"
        )
        self.by_segment = warehouse.table(
            f"{table_prefix}_by_segment", _BY_SEGMENT_LAYOUT
        )
        self.by_id = warehouse.table(f"{table_prefix}_by_id", _BY_ID_LAYOUT)

    def load(self, activities: DataFrame) -> None:
        self.by_segment.overwrite(checkpoint(self.keyed(activities)))
        self.by_id.overwrite(_select_context_columns(self.by_segment.read()))

    def keyed(self, activities: DataFrame) -> DataFrame:
        keyed_activities = with_metric_keys(
            activities.where("segment_id IS NOT NULL"),
            self._metrics,
            self._audience,
            compact=True,
        )
        # Period boundaries fall on midnight, so timestamps can be truncated to the day.
        day = to_date("ts").cast("timestamp_ntz").alias("ts")
        return keyed_activities.select(
            "id", day, "segment_id", *IDENTITY_COLUMNS, "hits"
        )

    def places(self, ids: DataFrame, changes: DataFrame | None) -> DataFrame:
        """Return the context columns for the given activity ids after applying ``changes`` (one row per id)."""
        indexed_rows = self.by_id.read(near=ids).join(ids, "id", "left_semi")
        if changes is None:
            return indexed_rows
        changes = changes.join(ids, "id", "left_semi")
        return indexed_rows.join(changes.select("id"), "id", "left_anti").unionByName(
            _select_context_columns(self.keyed(changes))
        )

    def overlay(self, indexed_rows: DataFrame, changes: DataFrame | None) -> DataFrame:
        """Merge ``changes`` (one row per id) into the indexed rows, dropping activities that no longer qualify."""
        if changes is None:
            return indexed_rows
        return indexed_rows.join(changes.select("id"), "id", "left_anti").unionByName(
            self.keyed(changes)
        )


def _select_context_columns(keyed_activities: DataFrame) -> DataFrame:
    """Select only the columns that determine which contexts an activity belongs to."""
    return keyed_activities.selectExpr(
        "id",
        "ts",
        "segment_id",
        "member_id",
        "transform(hits, hit -> struct(hit.metric)) AS hits",
    )
