"""Tests for the CLI and the example config."""

from pathlib import Path

import pytest

from metricboard import SettingError
from metricboard.cli import main
from metricboard.plans.entry import entries_from_file
from metricboard.queries.deployment import MAIN_TENANT, NOW
from metricboard.sources.table import TableLayout
from tests.samples import WEDNESDAY, corrupt_files

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "examples" / "entries.toml"
CALCULATE_COMMAND = "calculate --table boards --metrics activities,commits --tenant t1 --projects alpha --time-ranges"


@pytest.fixture
def run(spark, week_dir, warehouse, capsys):
    def run_cli(command, data_dir=week_dir, now=WEDNESDAY):
        exit_code = main(
            [
                "--data",
                str(data_dir),
                "--warehouse",
                warehouse.location,
                "--now",
                str(now),
                *command.split(),
            ]
        )
        captured = capsys.readouterr()
        return exit_code, captured.out.replace(" ", "") + captured.err

    return run_cli


def test_board_lookup_reads_only_its_project_partition(run, warehouse):
    assert run(f"{CALCULATE_COMMAND} 7d --projects all --per-project")[0] == 0
    assert corrupt_files(
        Path(warehouse.path("boards")).glob("data/project_table=beta_x/*.parquet")
    )
    assert (
        "|m1|forge|ann|"
        in run("board --table boards --metric commits --project alpha --time-range 7d")[
            1
        ]
    )


def test_repeated_backfill_does_not_duplicate_rows(run, warehouse):
    for limit in (5, 1):
        assert (
            run(
                f"backfill --table past --metrics activities --tenant t1 --start 2023-10-01 --limit {limit}"
            )[0]
            == 0
        )
    rows = (
        warehouse.results("past")
        .read()
        .selectExpr("project_slug", "time_range", "day(date_from)")
        .collect()
    )
    assert sorted(rows) == [
        ("Beta-X", "7d", 6),
        ("alpha", "30d", 1),
        ("alpha", "7d", 6),
        ("alpha", "7d", 30),
    ]


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (f"serve --tenant {MAIN_TENANT}", "request_answers"),
        ("delete --table boards", "pending_after_deletion"),
        ("apply-changes", "activities"),
        ("stream backlog", "retry_backlog"),
        (f"stream weekly --metric commits --tenant {MAIN_TENANT}", "weekly_counts"),
    ],
)
def test_jobs_write_their_output_tables(run, odd_dir, warehouse, command, table):
    assert run(command, odd_dir, NOW)[0] == 0
    assert not warehouse.table(table, TableLayout(key=())).read().isEmpty()


def test_invalid_setting_prints_error_and_exits_nonzero(run):
    exit_code, output = run(f"{CALCULATE_COMMAND} fortnight")
    assert exit_code == 1 and "unknown time range 'fortnight'" in output


def test_example_config_populates_every_table(run, warehouse, test_data):
    assert (
        run(f"sync --settings {EXAMPLE_CONFIG_PATH}", test_data / "sf0.001", NOW)[0]
        == 0
    )
    entries = entries_from_file(EXAMPLE_CONFIG_PATH)
    assert not any(entry.table_in(warehouse).read().isEmpty() for entry in entries)
    assert warehouse.ledger().read().count() == sum(
        len(entry.metrics) for entry in entries
    )
    assert "|nightly:boards:commits|" in run("runs")[1]


@pytest.mark.parametrize(
    "text",
    [
        "[entries.a",
        '[entries.a]\ntable = "t"',
        '[entries.a]\ntable = "t"\ntenant_id = ""\nlimt = 3',
    ],
)
def test_invalid_config_files_are_rejected(tmp_path, text):
    (tmp_path / "entries.toml").write_text(text)
    with pytest.raises(SettingError):
        entries_from_file(tmp_path / "entries.toml")
