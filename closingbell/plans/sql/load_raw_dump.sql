SELECT name AS column_name, unnest(value)
FROM (
    UNPIVOT (
        SELECT {
            loaded_rows: count(*),
            null_values: count(*) - count(COLUMNS(*)),
            empty_values: count(if(COLUMNS(*) = '', 1, NULL)),
            distinct_values: count(DISTINCT COLUMNS(*)),
            characters: coalesce(sum(length(COLUMNS(*))), 0)::BIGINT
        }
        FROM (SELECT * EXCLUDE (id, rank_no, ingested_at) FROM raw_listings)
    )
    ON COLUMNS(*)
)
