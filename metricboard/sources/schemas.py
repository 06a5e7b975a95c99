"""The declared schema of every input table. Timestamps are UTC."""

ACTIVITIES_SCHEMA = """
    id string, type string, ts timestamp_ntz, tenant_id string, segment_id string, member_id string,
    platform string, username string, source_id string, source_parent_id string, url string,
    attributes string, deleted_at timestamp_ntz, created_at timestamp_ntz
"""

MEMBERS_SCHEMA = "id string, logo_url string, is_bot boolean"

SUBPROJECTS_SCHEMA = "id string, project_slug string"

ACTIVITY_CHANGES_SCHEMA = (
    f"change_id bigint, changed_at timestamp_ntz, {ACTIVITIES_SCHEMA}"
)

STORED_BOARDS_SCHEMA = """
    metric string, project_slug string, time_range string, date_from date, date_to date, row_number int,
    last_calculated_at timestamp_ntz, logo_url string, member_id string, platform string, username string,
    is_bot boolean, contributions bigint, prev_contributions bigint, all_contributions bigint,
    percent_total double, change_from_previous double, all_contributors bigint
"""

CALC_ENTRIES_SCHEMA = """
    entry_name string, result_table string, metrics array<string>, project_slugs string, time_ranges string,
    max_frequency string, tenant_id string, with_bots boolean, rolling array<string>, date_from string,
    date_to string, row_limit int, cleanup boolean
"""

SYNC_LEDGER_SCHEMA = "metric_name string, last_synced_at timestamp_ntz"

CALC_REQUESTS_SCHEMA = """
    request_id bigint, requested_at timestamp_ntz, metric string, project_slug string, time_range string,
    rolling boolean, date_from string, date_to string, with_bots boolean, row_limit int, row_offset int,
    delete_keys string
"""

TASK_RUNS_SCHEMA = """
    run_id bigint, metric_name string, project_slug string, time_range string, attempt int,
    started_at timestamp_ntz, finished_at timestamp_ntz, exit_code int
"""

SCHEMAS_BY_TABLE = {
    "activities": ACTIVITIES_SCHEMA,
    "members": MEMBERS_SCHEMA,
    "subprojects": SUBPROJECTS_SCHEMA,
    "activity_changes": ACTIVITY_CHANGES_SCHEMA,
    "stored_boards": STORED_BOARDS_SCHEMA,
    "calc_entries": CALC_ENTRIES_SCHEMA,
    "sync_ledger": SYNC_LEDGER_SCHEMA,
    "calc_requests": CALC_REQUESTS_SCHEMA,
    "task_runs": TASK_RUNS_SCHEMA,
}
