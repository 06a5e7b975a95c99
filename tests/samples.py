"""Small input tables for tests. All people, projects and URLs are synthetic."""

from __future__ import annotations

import random
import re
import uuid
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from metricboard.functions.activity import CONTRIBUTION_TYPES
from metricboard.metrics import METRIC_NAMES
from metricboard.queries.deployment import MAIN_PROJECT, MAIN_TENANT, NOW
from metricboard.queries.plain_sql import CALENDAR_PERIODS
from metricboard.sources import schemas

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(rows: list, schema_ddl: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a row are null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in re.findall(r"(\w+) ([\w<>]+)", schema_ddl)
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, rows: list, schema_ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema_ddl), schema_ddl)


def write_tables(data_dir: Path, **tables: list) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, schemas.SCHEMAS_BY_TABLE[name]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def list_files(directory: str | Path) -> set[str]:
    return {
        str(path.relative_to(directory))
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def corrupt_files(files: Iterable[Path]) -> int:
    """Corrupt files so a test can verify that a job never reads them. Return the file count."""
    return len([file.write_bytes(b"corrupted for the test") for file in files])


def make_activity(
    index: int, member_id: str, username: str | None, kind: str, **overrides
) -> dict:
    defaults = {
        "ts": datetime(2023, 11, 7),
        "created_at": datetime(2023, 11, 8),
        "tenant_id": "t1",
        "segment_id": "s1",
        "platform": "forge",
        "attributes": '{"isMainBranch":true}',
    }
    return {
        "id": f"a{index}",
        "member_id": member_id,
        "username": username,
        "type": kind,
        **defaults,
        **overrides,
    }


# On this date, the 7d range is 6 to 13 November and its comparison window starts on 30 October.
WEDNESDAY = datetime(2023, 11, 15, 6)

ONE_WEEK_TABLES = {
    "members": [
        ("m1", "m1.png", False),
        ("m2", None, False),
        ("m3", "", False),
        ("mb", "", True),
        ("mn", "", None),
    ],
    "subprojects": [
        ("s1", "alpha"),
        ("s2", "alpha"),
        ("s3", "Beta-X"),
        ("s4", " "),
        ("s5", None),
    ],
    "activities": [
        make_activity(
            1, "m1", "ann", "authored-commit", source_id="c1", ts=datetime(2023, 11, 6)
        ),
        make_activity(2, "m1", "ann", "committed-commit", source_parent_id="c1"),
        make_activity(
            3,
            "m2",
            "bob",
            "co-authored-commit",
            source_parent_id="c1",
            attributes='{"isMainBranch":"true"}',
        ),
        make_activity(
            4,
            "m1",
            "ann",
            "authored-commit",
            source_id="c2",
            attributes='{"isMainBranch":false}',
        ),
        make_activity(5, "m1", "ann", "issues-closed", url="i/1#a", segment_id="s2"),
        make_activity(6, "m1", "ann", "issues-closed", url="i/1#b"),
        make_activity(7, "m2", "bob", "pull_request-comment", url="p/1#a"),
        make_activity(
            8, "m2", "bob", "pull_request-review-thread-comment", url="p/1#b"
        ),
        make_activity(9, "m1", "ann", "issue-comment", ts=datetime(2023, 11, 13)),
        make_activity(
            10, "m1", "ann", "issues-closed", url="i/2", ts=datetime(2023, 10, 30)
        ),
        make_activity(
            11,
            "m1",
            "ann",
            "issues-closed",
            url="i/3",
            ts=datetime(2023, 11, 5, 23, 59, 59),
        ),
        make_activity(12, "m3", None, "issue-comment"),
        make_activity(13, "m3", None, "issue-comment", ts=datetime(2023, 11, 1)),
        make_activity(14, "mb", "bot", "issue-comment"),
        make_activity(15, "mn", "nil", "issue-comment"),
        make_activity(
            16, "m1", "ann", "issue-comment", deleted_at=datetime(2023, 11, 8)
        ),
        make_activity(17, "m1", "ann", "issue-comment", tenant_id="t2"),
        make_activity(18, "mx", "ghost", "issue-comment"),
        make_activity(19, "m1", "ann", "pull_request-merged", segment_id="s3"),
        make_activity(
            20, "m2", "bob2", "issues-opened", url="i/9", ts=datetime(2023, 11, 1)
        ),
        make_activity(21, "m1", "ann", "star"),
    ],
}

EDGE_CASE_SLUGS = [
    MAIN_PROJECT,
    "Velmora_Mesh",
    "007",
    " padded ",
    "a/b=c%20:é*",
    "long-" * 70,
]

# The last five values are intentionally malformed JSON.
_EDGE_CASE_ATTRIBUTES = [
    *['{"isMainBranch":true}'] * 12,
    *[
        '{"isMainBranch": "true"}',
        '{"isMainBranch":"True"}',
        '{"a":{"isMainBranch":true}}',
        "[]",
        "null",
        None,
    ],
    *[
        "",
        '{"isMainBranch":true',
        '{"isMainBranch":true} x',
        "{'isMainBranch':true}",
        '{"isMainBranch":true,}',
    ],
]
_EDGE_CASE_DATE_BOUNDS = [
    *["2024", "2025-03", "2025-05-20 7", "2025-05-30T23:59:59.5Z"],
    *["2023-02-29", "2024-1-5", "2024\n", "", None],
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate all nine tables with nulls, blanks, duplicates and timestamps on period boundaries."""
    rng = random.Random(seed)
    pick = rng.choice
    boundaries = [
        datetime.fromisoformat(day)
        for period in CALENDAR_PERIODS.values()
        for day in period
    ]

    def make_timestamp() -> datetime:
        if rng.random() < 0.3:
            return pick(boundaries) - timedelta(microseconds=pick([0, 1]))
        return NOW - timedelta(days=rng.expovariate(1 / pick([15, 400])))

    def make_event(activity_id: str | None) -> dict:
        ts = make_timestamp()
        return {
            "id": activity_id,
            "type": pick([*CONTRIBUTION_TYPES, "star", "Issues-Opened"]),
            "ts": ts,
            "tenant_id": pick([MAIN_TENANT] * 8 + ["other", ""]),
            "segment_id": pick(
                [f"s{pick([0, 0, 0, rng.randrange(11)])}"] * 20 + [None]
            ),
            "member_id": pick([f"m{rng.randrange(32)}"] * 20 + [None]),
            "platform": pick(["forge"] * 6 + ["git", " ", None]),
            "username": pick(
                ["ann"] * 4
                + ["Ann", "ann ", "", "森", "\U0001f600", "former-user", None]
            ),
            "source_id": pick([f"c{rng.randrange(30)}"] * 5 + ["", None]),
            "source_parent_id": pick([f"c{rng.randrange(30)}"] * 5 + ["", None]),
            "url": pick(
                [f"u/{rng.randrange(25)}{pick(['', '#x', '#y#z'])}"] * 6
                + ["#x", "", None]
            ),
            "attributes": pick(_EDGE_CASE_ATTRIBUTES),
            "deleted_at": pick([None] * 9 + [NOW - timedelta(days=rng.randrange(40))]),
            "created_at": min(
                max(
                    ts + timedelta(hours=pick([-300, 0, 1, 48, 49, 900])),
                    datetime(2018, 1, 1),
                ),
                NOW,
            ),
        }

    def make_change(change_id: int) -> dict:
        row = {
            "change_id": change_id,
            "changed_at": NOW - timedelta(hours=rng.random() * 200),
            **make_event(pick(changed_ids)),
        }
        return {**row, pick(list(row)[2:]): None}

    def make_board(metric: str, slug: str, code: str, age_days: int) -> list[tuple]:
        reversed_period = pick(list(CALENDAR_PERIODS.values()))[::-1]
        period = [
            date.fromisoformat(day) - timedelta(age_days)
            for day in CALENDAR_PERIODS.get(code, reversed_period)
        ]
        timestamps = [NOW - timedelta(hours=pick([0, 6, 7, 400])) for _ in range(2)]
        return [
            (
                metric,
                slug,
                code,
                *period,
                rank,
                pick(timestamps),
                pick(["", None]),
                pick(["m1", "m2", "m3", None]),
            )
            + (
                pick(["forge", None]),
                pick(["ann", ""]),
                False,
                pick([9 - rank, 9 - rank, 1, None]),
                0,
            )
            + (
                pick([9] * 5 + [8, None]),
                pick([12.5, None]),
                100.0,
                pick([3] * 5 + [None]),
            )
            for rank in pick([[1], [1, 2, 3], [1, 2, 3], [2, 3], [1, 2, 4, 5]])
        ]

    def make_request(request_id: int) -> tuple:
        scope = (
            pick([*METRIC_NAMES[:3] * 4, "stars", None]),
            pick([*EDGE_CASE_SLUGS, *EDGE_CASE_SLUGS[:1] * 9, " ", None]),
        )
        period = (
            pick([*CALENDAR_PERIODS, "c", "c", "c", "ap", None]),
            pick([True, False, None]),
            *rng.sample(_EDGE_CASE_DATE_BOUNDS, 2),
        )
        page = (
            pick([None, None, 3, 2**31 - 1, 0, -1]),
            pick([None, None, 0, 2, 2**31 - 1, -1]),
        )
        keys = pick([None] * 8 + ["ps, tr", "tr,ps,df,dt", "dt,,ps", "", "TR"])
        return (
            request_id,
            NOW - timedelta(days=pick([0, 0, 31, 457])),
            *scope,
            *period,
            pick([True, None]),
            *page,
            keys,
        )

    def make_attempts(run_id: int, name: str, slug: str) -> list[tuple]:
        start = NOW - timedelta(days=9 - run_id)
        outcomes = [
            (start + timedelta(seconds=1.25), code) for code in (0, 0, 66, 1)
        ] + [(None, None), (None, 0)]
        return [
            (run_id, name, slug, "7d", attempt, start, *pick(outcomes))
            for attempt in pick([[1], [1, 2], [3]])
        ]

    ids = [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(1500)]
    changed_ids = [*ids[:60], "new1", "new2", "new3"]
    changes = [make_change(change_id) for change_id in range(150)]
    codes = [*CALENDAR_PERIODS, "c"]
    slugs = [*EDGE_CASE_SLUGS, "retired", ""]
    contexts = {
        (pick(METRIC_NAMES[:3]), pick(slugs), pick(codes), pick([0, 0, 7]))
        for _ in range(250)
    }
    task_runs = [
        row
        for run in range(4)
        for name in "abcde"
        for slug in EDGE_CASE_SLUGS[:2]
        for row in make_attempts(run, name, slug)
    ]
    nightly = (
        "nightly",
        "stored_boards",
        list(METRIC_NAMES[:3]),
        "all",
        "all-current",
        "48h",
        MAIN_TENANT,
    )
    return {
        "activities": [make_event(activity_id) for activity_id in ids],
        "members": [
            (f"m{n}", pick(["logo", "", None]), pick([False] * 5 + [True, None]))
            for n in range(30)
        ],
        "subprojects": [
            (f"s{n}", slug)
            for n, slug in enumerate([*EDGE_CASE_SLUGS, MAIN_PROJECT, "", "  ", None])
        ],
        "activity_changes": rng.sample(changes + changes[:20], len(changes) + 20),
        "stored_boards": [
            row for context in sorted(contexts) for row in make_board(*context)
        ],
        "calc_requests": [make_request(request_id) for request_id in range(200)],
        "task_runs": rng.sample(task_runs + task_runs[:9], len(task_runs) + 9),
        "sync_ledger": [
            ("nightly:stored_boards:commits", NOW - timedelta(hours=48)),
            ("b", NOW + timedelta(days=1)),
        ],
        "calc_entries": [
            (*nightly, None, None, None, None, 5, True),
            (
                "same table",
                "stored_boards",
                ["activities"],
                "top:+2",
                "y,yp",
                "1.5h30m",
                MAIN_TENANT,
                False,
                [" y "],
            ),
            (
                "",
                "../up",
                ["commits", None, " commits"],
                " 007,,x",
                "c,q,7D",
                " ",
                "other",
                True,
                [],
                "2024",
                "2026",
            ),
            (
                "no rows",
                "empty",
                ["commits"],
                "007",
                "a",
                None,
                MAIN_TENANT,
                None,
                None,
                None,
                None,
                0,
            ),
            (
                "no tenant",
                "empty",
                ["activities"],
                "top:-1",
                "c",
                "0",
                None,
                None,
                None,
                "2025",
                "2024",
                3,
            ),
            (
                "bad limit",
                "empty",
                ["activities"],
                "all",
                "a",
                None,
                MAIN_TENANT,
                None,
                None,
                None,
                None,
                -1,
            ),
            (
                "bad query",
                "empty",
                ["activities"],
                "sql:select nothing",
                "all",
                None,
                MAIN_TENANT,
            ),
            ("bad frequency", "empty", ["activities"], "all", "a", "-1h", MAIN_TENANT),
            ("nothing", "empty"),
        ],
    }
