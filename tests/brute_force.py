"""Pure Python reference implementation of the leaderboards, used to verify the Spark plans."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date

_URL_METRICS = {
    "issues-opened": "issues-opened",
    "issues-closed": "issues-closed",
    "pull_request-opened": "prs-opened",
    "pull_request-closed": "prs-closed",
    "pull_request-merged": "prs-merged",
    "pull_request-reviewed": "pr-reviews",
}


def get_metric_keys(row: dict) -> dict[str, str | None]:
    """Return the row's contribution key for each metric it matches."""
    activity_type = row["type"]
    if activity_type in ("authored-commit", "committed-commit", "co-authored-commit"):
        commit_id = row.get(
            "source_id" if activity_type == "authored-commit" else "source_parent_id"
        )
        return (
            {"activities": commit_id, "commits": commit_id}
            if _is_main_branch(row.get("attributes"))
            else {}
        )
    if activity_type in _URL_METRICS:
        url = row.get("url")
        return {
            "activities": row["id"],
            _URL_METRICS[activity_type]: url and url.split("#")[0],
        }
    if activity_type in ("pull_request-comment", "pull_request-review-thread-comment"):
        return {"activities": row["id"], "pr-comments": row["id"]}
    return {"activities": row["id"]} if activity_type == "issue-comment" else {}


def boards(
    tables: dict[str, list],
    tenant_id: str,
    time_range: str,
    date_from: date,
    date_to: date,
) -> list[tuple]:
    """Compute the full leaderboards for all metrics and projects in one period, excluding bots."""
    logos_by_member = {
        member_id: logo
        for member_id, logo, is_bot in tables["members"]
        if is_bot is False
    }
    slugs_by_segment = {
        segment: slug
        for segment, slug in tables["subprojects"]
        if slug and slug.strip(" ")
    }
    current, previous = (defaultdict(lambda: defaultdict(set)) for _ in range(2))
    for row in tables["activities"]:
        if (
            row["tenant_id"] != tenant_id
            or row.get("deleted_at")
            or row["member_id"] not in logos_by_member
        ):
            continue
        day = row["ts"].date()
        if (
            row["segment_id"] in slugs_by_segment
            and date_from - (date_to - date_from) <= day < date_to
        ):
            for metric, key in get_metric_keys(row).items():
                window = current if day >= date_from else previous
                window[metric, slugs_by_segment[row["segment_id"]]][
                    row["member_id"], row["platform"], row["username"]
                ].add(key)

    rows = []
    for scope, keys_by_identity in current.items():
        counts = {
            identity: len(keys - {None}) for identity, keys in keys_by_identity.items()
        }
        total = len(set().union(*keys_by_identity.values()) - {None})
        ranked_identities = sorted(
            counts,
            key=lambda identity: (
                -counts[identity],
                [(part is None, part or "") for part in identity],
            ),
        )
        for rank, identity in enumerate(ranked_identities, 1):
            previous_count, change_pct = 0, 100.0
            if identity in previous[scope] and None not in identity:
                previous_count = len(previous[scope][identity] - {None})
                change_pct = (
                    100 * ((counts[identity] - previous_count) / previous_count)
                    if previous_count
                    else None
                )
            share_pct = 100 * (counts[identity] / total) if total else None
            measures = (
                counts[identity],
                previous_count,
                total,
                share_pct,
                change_pct,
                len(counts),
            )
            rows.append(
                (
                    *scope,
                    time_range,
                    date_from,
                    date_to,
                    rank,
                    logos_by_member[identity[0]],
                    *identity,
                    False,
                    *measures,
                )
            )
    return rows


def _is_main_branch(attributes: str | None) -> bool:
    try:
        flag = json.loads(attributes)["isMainBranch"]
    except (TypeError, ValueError, KeyError):
        return False
    return flag is True or flag == "true"
