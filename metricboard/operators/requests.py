"""Process tables of on-demand requests, where each row has its own metric, project, date, range and page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    expr,
    forall,
    lit,
    sequence,
    size,
    split,
    struct,
    to_date,
    when,
)

from metricboard.columns import (
    LEADERBOARD_VALUE_COLUMNS,
    CONTEXT_COLUMNS,
    RESULT_KEY_COLUMNS,
    SCOPE_COLUMNS,
)
from metricboard.functions.dates import parse_date_bound
from metricboard.functions.ratios import null_to_zero
from metricboard.functions.text import clean_items, has_text
from metricboard.metrics import METRIC_NAMES, STANDARD_METRICS
from metricboard.operators.boards import (
    with_leaderboard_columns,
    leaderboard_sort_order,
)
from metricboard.operators.calendar import (
    CUSTOM_RANGE,
    KNOWN_RANGES,
    with_comparison_window,
    with_period,
)
from metricboard.operators.compact import assign_member_surrogate_keys
from metricboard.operators.counting import LeaderboardCounts, aggregate_by_context
from metricboard.operators.facts import Audience, contributions
from metricboard.operators.filters import Bots
from metricboard.operators.periods import within_reach
from metricboard.operators.ranking import (
    SHALLOW_RANK_THRESHOLD,
    add_row_numbers,
    paginate,
)
from metricboard.operators.results import DELETE_KEYS
from metricboard.session import checkpoint, with_known_size
from metricboard.sources.inputs import Sources

# Number of ranks per bucket when joining pages to a leaderboard.
_RANKS_PER_BUCKET = 128


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Add each request's validation ``status`` and resolve its named range or string bounds to dates.

    The status is the first of ``bad_metric``, ``bad_project``, ``bad_range``, ``bad_bounds`` and
    ``bad_page`` that applies, else ``ok``. Only ``ok`` requests have ``date_from``, ``date_to`` and
    ``prev_from``. The raw bounds are preserved in ``from_text`` and ``to_text``.
    """
    df = requests.withColumnsRenamed({"date_from": "from_text", "date_to": "to_text"})
    df = with_period(df, to_date("requested_at"), col("rolling"))
    is_custom = col("time_range") == CUSTOM_RANGE
    bound_cols = {"date_from": "from_text", "date_to": "to_text"}
    df = df.withColumns(
        {
            date_col: when(is_custom, parse_date_bound(col(text_col))).otherwise(
                col(date_col)
            )
            for date_col, text_col in bound_cols.items()
        }
    )
    status = (
        when(~col("metric").isin(*METRIC_NAMES).eqNullSafe(True), "bad_metric")
        .when(~has_text("project_slug"), "bad_project")
        .when(~col("time_range").isin(*KNOWN_RANGES).eqNullSafe(True), "bad_range")
        .when(
            is_custom
            & (
                parse_date_bound(col("from_text")).isNull()
                | parse_date_bound(col("to_text")).isNull()
            ),
            "bad_bounds",
        )
        .when((col("row_limit") < 0) | (col("row_offset") < 0), "bad_page")
        .otherwise("ok")
    )
    df = df.withColumn("status", status)
    df = df.withColumns(
        {
            date_col: when(col("status") == "ok", col(date_col))
            for date_col in bound_cols
        }
    )
    return with_comparison_window(df)


def answer_requests(sources: Sources, resolved: DataFrame, tenant_id: str) -> DataFrame:
    """Return the requested leaderboard page for every ``ok`` row from ``resolve_requests``.

    All requests share one scan of the fact table, and each distinct leaderboard is computed only once.
    """
    valid_requests = resolved.where(
        "status = 'ok' AND date_from < date_to AND NOT row_limit <=> 0"
    ).select(
        "request_id",
        col("with_bots").eqNullSafe(True).alias("with_bots"),
        *CONTEXT_COLUMNS,
        "row_limit",
        null_to_zero("row_offset").alias("row_offset"),
    )
    valid_requests = checkpoint(valid_requests)
    scope_cols = ("with_bots", *SCOPE_COLUMNS)
    sources = assign_member_surrogate_keys(sources)

    # Non-bot activity counts towards the leaderboards both with and without bots, if both are requested.
    projects = valid_requests.select("project_slug").distinct()
    facts = contributions(
        sources,
        STANDARD_METRICS,
        Audience(tenant_id, Bots.WITH),
        projects=projects,
        compact=True,
    )
    facts = within_reach(facts, valid_requests, scope_cols).where(
        "with_bots OR NOT is_bot"
    )
    counts = aggregate_by_context(
        facts,
        valid_requests.select("with_bots", *CONTEXT_COLUMNS).distinct(),
        scope_cols,
    )
    return with_leaderboard_columns(
        _join_pages_by_rank_bucket(counts, valid_requests), sources.members
    ).select("request_id", *RESULT_KEY_COLUMNS, *LEADERBOARD_VALUE_COLUMNS)


def _join_pages_by_rank_bucket(
    counts: LeaderboardCounts, pages: DataFrame
) -> DataFrame:
    """Join pages to ranked rows by rank bucket, so that a small page is never joined to an entire large leaderboard."""
    context_cols = list(counts.context)
    pages = checkpoint(
        pages.join(counts.totals(), context_cols).where("row_offset < all_contributors")
    )
    max_rank = "least(CAST(row_offset AS bigint) + row_limit, all_contributors)"
    buckets = expr(
        f"explode(sequence(row_offset DIV {_RANKS_PER_BUCKET}, ({max_rank} - 1) DIV {_RANKS_PER_BUCKET}))"
    )
    ranked = _rank_boards(
        counts,
        deep=pages.where(f"{max_rank} > {SHALLOW_RANK_THRESHOLD}")
        .select(*context_cols)
        .distinct(),
    )
    ranked = ranked.withColumn(
        "block", expr(f"(row_number - 1) DIV {_RANKS_PER_BUCKET}")
    )
    joined = ranked.join(pages.withColumn("block", buckets), [*context_cols, "block"])
    return paginate(joined, col("row_limit"), col("row_offset"))


def _rank_boards(counts: LeaderboardCounts, deep: DataFrame) -> DataFrame:
    """Rank the ``deep`` leaderboards in full. For the others, keep only each task's top rows before the shuffle."""
    context_cols = list(counts.context)
    identities = counts.identities()
    if deep.isEmpty():
        return add_row_numbers(
            identities,
            context_cols,
            leaderboard_sort_order(),
            depth=SHALLOW_RANK_THRESHOLD,
        )
    deep = with_known_size(deep)
    top_ranked = add_row_numbers(
        identities.join(deep, context_cols, "left_anti"),
        context_cols,
        leaderboard_sort_order(),
        depth=SHALLOW_RANK_THRESHOLD,
    )
    fully_ranked = add_row_numbers(
        checkpoint(identities.join(deep, context_cols, "left_semi")),
        context_cols,
        leaderboard_sort_order(),
    )
    return top_ranked.unionByName(fully_ranked)


def resolve_deletions(requests: DataFrame) -> DataFrame:
    """Resolve the requests that have ``delete_keys`` and parse the keys into an array.

    Their status can also be ``no_delete_keys`` or ``bad_delete_keys``.
    """
    keys = clean_items(split("delete_keys", ","))
    deletions = resolve_requests(
        requests.where(col("delete_keys").isNotNull())
    ).withColumn("delete_keys", keys)
    status = (
        when(col("status") != "ok", col("status"))
        .when(size("delete_keys") == 0, "no_delete_keys")
        .when(
            ~forall("delete_keys", lambda key: key.isin(*DELETE_KEYS)),
            "bad_delete_keys",
        )
        .otherwise("ok")
    )
    return deletions.withColumn("status", status)


def find_rows_to_delete(results: DataFrame, deletions: DataFrame) -> DataFrame:
    """Return the stored rows that match any ``ok`` row from ``resolve_deletions``.

    Each deletion is a pattern: a context with its unspecified columns set to null. A stored context can
    match only 15 patterns, one per non-empty subset of keys, so enumerating them allows an equi-join.
    """
    key_cols = list(DELETE_KEYS.values())
    pattern_cols = (
        when(array_contains("delete_keys", key), col(name)).alias(name)
        for key, name in DELETE_KEYS.items()
    )
    patterns = (
        deletions.where("status = 'ok'")
        .select(struct("metric", *pattern_cols).alias("pattern"))
        .distinct()
    )

    subset_masks = explode(sequence(lit(1), lit(2 ** len(key_cols) - 1)))
    masked_cols = (
        expr(f"IF(getbit(mix, {bit}) = 1, {name}, NULL) AS {name}")
        for bit, name in enumerate(key_cols)
    )
    candidates = (
        results.select(*CONTEXT_COLUMNS)
        .distinct()
        .withColumn("mix", subset_masks)
        .withColumn("pattern", struct("metric", *masked_cols))
    )
    contexts_to_delete = candidates.join(patterns, "pattern", "left_semi").select(
        *CONTEXT_COLUMNS
    )
    return results.join(contexts_to_delete, list(CONTEXT_COLUMNS), "left_semi")
