-- What happened in one project and period, by activity type, most frequent first.
SELECT a.type, count(*) AS n_activities, count(DISTINCT a.member_id) AS n_members, max(a.ts) AS last_ts
FROM activities a
JOIN subprojects s ON s.id = a.segment_id
WHERE s.project_slug = :project_slug
  AND a.tenant_id = :tenant_id AND a.deleted_at IS NULL
  AND a.ts >= :date_from AND a.ts < :date_to
GROUP BY a.type
ORDER BY n_activities DESC, a.type
LIMIT :limit OFFSET :offset
