SELECT
    table_name, check_name, date_trunc('week', checked_at)::DATE AS week_start,
    count(*) AS verdicts,
    count(*) FILTER (status = 'PASS') AS passed,
    count(*) FILTER (status = 'WARN') AS warned,
    count(*) FILTER (status = 'FAIL') AS failed,
    count(*) FILTER (status IS NULL OR status NOT IN ('PASS', 'WARN', 'FAIL')) AS other,
    passed / verdicts AS pass_rate,
    last(status ORDER BY checked_at, id) AS last_status
FROM quality_log
GROUP BY table_name, check_name, week_start
