WITH measured AS (
    SELECT *, lower(data_type) AS kind, max_length::BIGINT AS n, greatest(50, least(n // 5, 500)) AS margin,
           CASE WHEN kind IN ('char', 'varchar') THEN n - least(n + margin, 65535)
                WHEN kind IN ('nchar', 'nvarchar') THEN 3 * n - least(2 * n + margin, 65535) END AS excess,
           CASE WHEN kind = 'tinyint' THEN 'SIGN'
                WHEN kind IN ('datetime', 'datetime2') THEN 'PRECISION'
                WHEN kind IN ('text', 'ntext', 'xml') THEN 'UNLIMITED'
                WHEN kind IN ('char', 'varchar', 'nchar', 'nvarchar') AND n < 0 THEN 'UNLIMITED'
                WHEN n > 0 AND excess > 0 THEN 'WIDTH' END AS risk
    FROM cat_columns
)
SELECT table_schema, table_name, ordinal_position, column_name, risk,
       CASE WHEN risk = 'WIDTH' THEN excess END AS bytes_short
FROM measured
WHERE risk IS NOT NULL
