-- The days on which a project saw most activity.
SELECT to_date(a.ts) AS day, count(*) AS n_activities
FROM activities a
JOIN subprojects s ON s.id = a.segment_id
WHERE s.project_slug = :project_slug
  AND a.tenant_id = :tenant_id AND a.deleted_at IS NULL
  AND a.ts >= :date_from AND a.ts < :date_to
GROUP BY day
HAVING count(*) >= :min_activities
ORDER BY n_activities DESC, day
LIMIT :limit OFFSET :offset
