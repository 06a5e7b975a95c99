"""Column name groups shared across the library."""

# Identifies a contributor on a leaderboard. A member can have several identities.
IDENTITY_COLUMNS = ("member_id", "platform", "username")

# The metric and the project it is calculated for.
SCOPE_COLUMNS = ("metric", "project_slug")

# A named date range; date_to is exclusive.
PERIOD_COLUMNS = ("time_range", "date_from", "date_to")

# One unit of calculation. Its rows are stored, skipped and replaced together.
CONTEXT_COLUMNS = (*SCOPE_COLUMNS, *PERIOD_COLUMNS)

# The primary key and the leading columns of every result table.
RESULT_KEY_COLUMNS = (*CONTEXT_COLUMNS, "row_number")
RESULT_HEADER_COLUMNS = (*RESULT_KEY_COLUMNS, "last_calculated_at")

# Value columns that follow the header columns in contributor count tables and leaderboard tables.
COUNT_VALUE_COLUMNS = ("logo_url", *IDENTITY_COLUMNS, "is_bot", "contributions")
LEADERBOARD_VALUE_COLUMNS = (
    *COUNT_VALUE_COLUMNS,
    "prev_contributions",
    "all_contributions",
    "percent_total",
    "change_from_previous",
    "all_contributors",
)
