-- An incident and the PASS that ends it have the same number of passes before them.
WITH counted AS (
    SELECT
        *,
        status IS NOT DISTINCT FROM 'PASS' AS passed,
        count(*) FILTER (passed) OVER (
            PARTITION BY check_name ORDER BY checked_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS passes_before
    FROM quality_log
    WHERE checked_at IS NOT NULL
)
SELECT
    first(id ORDER BY checked_at, id) AS first_id,
    check_name,
    min(checked_at) AS started_at,
    max(checked_at) FILTER (NOT passed) AS last_seen_at,
    max(checked_at) FILTER (passed) AS resolved_at,
    count(*) FILTER (NOT passed) AS verdicts,
    count(*) FILTER (status = 'FAIL') AS failures
FROM counted
GROUP BY check_name, passes_before
HAVING verdicts > 0
