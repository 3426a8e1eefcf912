SELECT started_at::DATE AS run_day,
       CASE WHEN error_text IS NULL THEN 'UNKNOWN'
            WHEN regexp_matches(
                error_text, 'OutOfMemoryError|Connection refused|Py4JNetworkError|Answer from Java side is empty'
            ) THEN 'CRASH'
            WHEN regexp_matches(error_text, 'Can''t connect|Lost connection|2003|2013|Timeout') THEN 'CONNECTION'
            ELSE 'OTHER' END AS cause,
       count(*) AS results, count(DISTINCT (source_schema, table_name)) AS tables_hit,
       count(*) FILTER (status = 'success') AS recovered
FROM (SELECT DISTINCT * FROM run_results)
WHERE status = 'failed' OR error_text IS NOT NULL
GROUP BY ALL
