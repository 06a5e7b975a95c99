-- The platforms that each project's activities came from, busiest first, for all contexts in one scan.
-- Activities are added up by day before they are repeated for every range that holds them.
WITH days AS (
    SELECT s.project_slug, to_date(a.ts) AS day, a.platform, a.member_id, count(*) AS n_activities
    FROM activities a
    JOIN subprojects s ON s.id = a.segment_id
    WHERE a.tenant_id = :tenant_id AND a.deleted_at IS NULL
      AND a.ts >= :date_from AND a.ts < :date_to
    GROUP BY ALL
)
SELECT c.project_slug, c.time_range, d.platform,
    sum(d.n_activities) AS n_activities, count(DISTINCT d.member_id) AS n_members
FROM days d
JOIN contexts c ON c.project_slug = d.project_slug AND d.day >= c.date_from AND d.day < c.date_to
GROUP BY c.project_slug, c.time_range, d.platform
ORDER BY n_activities DESC, d.platform NULLS LAST, c.project_slug
