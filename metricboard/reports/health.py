"""Data quality checks for result tables: integrity, staleness, counts inflated by duplicates, and drift from the sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    isnull,
    struct,
    to_date,
    to_json,
    when,
)

from metricboard.columns import CONTEXT_COLUMNS, IDENTITY_COLUMNS, SCOPE_COLUMNS
from metricboard.functions.literals import timestamp_literal
from metricboard.metrics import STANDARD_METRICS, Metric
from metricboard.operators.boards import rank_tally
from metricboard.operators.calendar import Period
from metricboard.operators.compact import (
    MEMBER_SURROGATE_KEY,
    digest,
    get_member_surrogate_keys,
    assign_member_surrogate_keys,
    with_contribution_key,
)
from metricboard.operators.contexts import get_stored_contexts
from metricboard.operators.counting import aggregate_by_context, aggregate_by_period
from metricboard.operators.facts import Audience, contributions
from metricboard.operators.periods import PeriodIndex, within_reach
from metricboard.session import checkpoint
from metricboard.sources.inputs import Sources

# Deduplication key for events: every activity column except the id and the ingestion time.
_EVENT_COLUMNS = """
    type ts tenant_id segment_id member_id platform username source_id source_parent_id url attributes deleted_at
""".split()


def audit_stored_boards(
    results: DataFrame, limit: int, *, block_rows: int = 4096
) -> DataFrame:
    """Flag signs of an interrupted write or a rerun that wrote fewer rows, per stored context.

    ``sound`` is true if no flag is set. ``limit`` is the row limit the leaderboards were written with.
    Sort order is checked within blocks of row numbers and then across blocks, so no task has to sort
    a whole leaderboard.
    """
    rows = results.withColumn("block", floor(col("row_number") / block_rows))
    preceding_rows = _preceding_rows_frame(
        Window.partitionBy(*CONTEXT_COLUMNS, "block").orderBy("row_number")
    )
    rows = rows.withColumn(
        "rises", col("contributions") > F.min("contributions").over(preceding_rows)
    )
    min_max_columns = (
        "row_number",
        "contributions",
        "all_contributions",
        "all_contributors",
    )
    blocks = rows.groupBy(*CONTEXT_COLUMNS, "block").agg(
        expr("count(*) AS n_rows"),
        expr("bool_or(rises) AS rises"),
        *(
            expr(f"{agg_func}({name}) AS {agg_func}_{name}")
            for name in min_max_columns
            for agg_func in ("min", "max")
        ),
    )
    preceding_blocks = _preceding_rows_frame(
        Window.partitionBy(*CONTEXT_COLUMNS).orderBy("block")
    )
    blocks = blocks.withColumn(
        "jumps",
        col("max_contributions") > F.min("min_contributions").over(preceding_blocks),
    )
    checks = {
        "has_gaps": "min(min_row_number) != 1 OR max(max_row_number) != sum(n_rows)",
        "cut_short": f"sum(n_rows) < {int(limit)} AND sum(n_rows) < max(max_all_contributors)",
        "out_of_order": "bool_or(rises OR jumps)",
        "mixed_totals": " OR ".join(
            f"min(min_{name}) != max(max_{name})" for name in min_max_columns[2:]
        ),
    }
    boards = blocks.groupBy(*CONTEXT_COLUMNS).agg(
        expr("sum(n_rows) AS n_rows"),
        *(
            expr(f"coalesce({condition}, false) AS {flag}")
            for flag, condition in checks.items()
        ),
    )
    identities = results.select(*CONTEXT_COLUMNS, *IDENTITY_COLUMNS).distinct()
    identities = identities.groupBy(*CONTEXT_COLUMNS).agg(
        expr("count(*) AS n_identities")
    )
    boards = boards.join(identities, list(CONTEXT_COLUMNS)).withColumn(
        "repeated_identity", expr("n_identities < n_rows")
    )
    return boards.drop("n_identities").withColumn(
        "sound", expr(f"NOT ({' OR '.join(checks)} OR repeated_identity)")
    )


def outdated(
    sources: Sources,
    results: DataFrame,
    audience: Audience,
    metrics: Sequence[Metric] = STANDARD_METRICS,
) -> DataFrame:
    """Return stored contexts affected by late-arriving or deleted activities since their last calculation.

    An activity affects a context if it falls in the context's period or comparison window. Pass the result to
    ``refresh`` as ``only``, with a forced entry, to recalculate just these contexts.
    """
    contexts = checkpoint(
        get_stored_contexts(results).withColumnRenamed(
            "last_calculated_at", "calculated_at"
        )
    )
    facts = contributions(sources, metrics, audience, keep_deleted=True)
    min_calculated_at = contexts.agg(F.min("calculated_at")).first()[0]
    if min_calculated_at is not None:
        facts = facts.where(
            (col("created_at") > timestamp_literal(min_calculated_at))
            | (col("deleted_at") > timestamp_literal(min_calculated_at))
        )
    index = PeriodIndex(contexts)
    events = index.narrow(facts).select(
        *SCOPE_COLUMNS, to_date("ts").alias("day"), "created_at", "deleted_at"
    )
    counts = (
        index.join(events, SCOPE_COLUMNS)
        .groupBy(*CONTEXT_COLUMNS, "calculated_at")
        .agg(
            expr(
                "count_if(created_at > calculated_at AND deleted_at IS NULL) AS n_late"
            ),
            expr(
                "count_if(created_at <= calculated_at AND deleted_at > calculated_at) AS n_deleted"
            ),
        )
    )
    return counts.where("n_late > 0 OR n_deleted > 0")


def compute_board_drift(
    sources: Sources,
    results: DataFrame,
    audience: Audience,
    limit: int,
    metrics: Sequence[Metric] = STANDARD_METRICS,
) -> DataFrame:
    """Count the identities that a recalculation would keep, change, add and remove in each stored context.

    Duplicate stored identities are compared using the row with the lowest row number. Nothing is written.
    """
    contexts = checkpoint(results.select(*CONTEXT_COLUMNS).distinct())
    sources = assign_member_surrogate_keys(sources)
    facts = within_reach(
        contributions(sources, metrics, audience, compact=True), contexts
    )
    recalculated = rank_tally(aggregate_by_context(facts, contexts), depth=limit)
    # Stored members missing from the members table have no surrogate key, so distinguish them by their original id.
    stored = results.join(
        get_member_surrogate_keys(sources.members), "member_id", "left"
    ).withColumns(
        {
            "member_id": col(MEMBER_SURROGATE_KEY),
            "unknown_id": when(isnull(MEMBER_SURROGATE_KEY), col("member_id")),
        }
    )
    comparison_columns = (
        *CONTEXT_COLUMNS,
        *IDENTITY_COLUMNS,
        "row_number",
        "contributions",
        "all_contributions",
    )
    combined = stored.selectExpr(
        *comparison_columns, "unknown_id", "true AS stored"
    ).union(
        recalculated.selectExpr(
            *comparison_columns, "NULL AS unknown_id", "false AS stored"
        )
    )
    identities = combined.groupBy(
        *CONTEXT_COLUMNS, *IDENTITY_COLUMNS, "unknown_id"
    ).agg(
        expr("count_if(stored) AS stored_rows"),
        expr("count_if(NOT stored) AS fresh_rows"),
        expr(
            "min_by(contributions, IF(stored, row_number, NULL)) <=> max(IF(stored, NULL, contributions)) AS same"
        ),
        expr("max(IF(stored, all_contributions, NULL)) AS stored_total"),
        expr("max(IF(stored, 0, all_contributions)) AS fresh_total"),
    )
    return identities.groupBy(*CONTEXT_COLUMNS).agg(
        expr("sum(stored_rows) AS n_stored"),
        expr("sum(fresh_rows) AS n_fresh"),
        expr("count_if(stored_rows > 0 AND fresh_rows > 0 AND same) AS n_same"),
        expr("count_if(stored_rows > 0 AND fresh_rows > 0 AND NOT same) AS n_changed"),
        expr("count_if(stored_rows = 0) AS n_added"),
        expr("count_if(fresh_rows = 0) AS n_removed"),
        expr("max(stored_total) AS stored_total"),
        expr("max(fresh_total) AS fresh_total"),
    )


def reimport_effects(
    sources: Sources,
    metrics: Sequence[Metric],
    audience: Audience,
    periods: Sequence[Period],
) -> DataFrame:
    """Return leaderboard rows whose count or rank changes when events are deduplicated, keeping the lowest id.

    Activities with a ``source_id`` are duplicates if they differ only in ``id`` and ``created_at``. They are
    matched by hash to avoid shuffling long strings, and both versions of every leaderboard come from one scan.
    """
    content_hash = digest(
        to_json(array(*(col(name).cast("string") for name in _EVENT_COLUMNS)))
    )
    dedup_key = when(col("source_id") != "", content_hash).otherwise(
        col("id").cast("binary")
    )
    sources = assign_member_surrogate_keys(
        sources.replace(activities=sources.activities.withColumn("event", dedup_key))
    )
    dimension_columns = (*SCOPE_COLUMNS, "ts", *IDENTITY_COLUMNS)
    key_columns = ("id", "key_is_id", "shared_key")
    facts = checkpoint(
        contributions(sources, metrics, audience, compact=True).select(
            *dimension_columns, *key_columns, "event"
        )
    )
    deduplicated = facts.groupBy(*dimension_columns, "event").agg(
        F.min(struct(*key_columns)).alias("least")
    )
    combined = facts.selectExpr(
        *dimension_columns, *key_columns, "false AS corrected"
    ).union(deduplicated.selectExpr(*dimension_columns, "least.*", "true AS corrected"))
    value_columns = ("row_number", "contributions", "all_contributions")
    ranked = rank_tally(
        aggregate_by_period(
            with_contribution_key(combined), periods, ("corrected", *SCOPE_COLUMNS)
        )
    )
    comparison = ranked.groupBy(*CONTEXT_COLUMNS, *IDENTITY_COLUMNS).agg(
        *(
            expr(f"max(IF(corrected, NULL, {name})) AS {name}")
            for name in value_columns
        ),
        *(
            expr(f"max(IF(corrected, {name}, NULL)) AS corrected_{name}")
            for name in value_columns
        ),
    )
    changed = comparison.where(
        "row_number != corrected_row_number OR contributions != corrected_contributions"
    )
    changed = changed.withColumnRenamed("member_id", MEMBER_SURROGATE_KEY).join(
        get_member_surrogate_keys(sources.members), MEMBER_SURROGATE_KEY
    )
    return changed.select(
        *CONTEXT_COLUMNS,
        value_columns[0],
        *IDENTITY_COLUMNS,
        *value_columns[1:],
        *(f"corrected_{name}" for name in value_columns),
    )


def _preceding_rows_frame(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)
