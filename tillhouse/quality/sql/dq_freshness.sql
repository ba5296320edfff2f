-- uses: source_tables, source_rows
WITH arrivals AS (
    SELECT table_name, cells, id::HUGEINT AS id, try_cast(cells[2] AS TIMESTAMP) AS created_at FROM source_rows
), judged AS (
    SELECT *,
        max(created_at) FILTER (id IS NOT NULL) OVER (
            PARTITION BY table_name ORDER BY id NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS clock,
        greatest(date_sub('second', created_at, clock), 0) AS lateness
    FROM arrivals
)
SELECT table_name, count(cells) - count(created_at) AS undated_rows, min(created_at) AS first_at,
    max(created_at) AS last_at,
    ifnull(last_at::DATE - first_at::DATE + 1 - count(DISTINCT created_at::DATE), 0) AS missing_days,
    count(*) FILTER (lateness > 3600) AS late_rows, ifnull(max(lateness), 0) AS max_late_seconds
FROM source_tables LEFT JOIN judged USING (table_name)
WHERE table_name <> 'products'
GROUP BY table_name
