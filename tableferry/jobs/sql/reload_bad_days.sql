WITH contents AS (
    SELECT * EXCLUDE (in_source), count(*) FILTER (in_source) AS in_lake, count(*) FILTER (NOT in_source) AS held
    FROM ({{tableferry.reconcile/both_ledgers}})
    GROUP BY ALL
)
SELECT posting_date,
       CASE WHEN bool_and(in_lake = held) THEN 'KEEP' WHEN sum(in_lake) = 0 THEN 'DROP' ELSE 'RELOAD' END AS repair,
       sum(held)::BIGINT AS rows_before, sum(in_lake)::BIGINT AS rows_after
FROM contents
GROUP BY posting_date
