SELECT table_schema, table_name, ordinal_position, column_name,
       CASE
           WHEN kind IN ('char', 'varchar') AND n > 0 THEN 'VARCHAR(' || least(n + margin, 65535) || ')'
           WHEN kind IN ('nchar', 'nvarchar') AND n > 0 THEN 'VARCHAR(' || least(2 * n + margin, 65535) || ')'
           WHEN kind IN ('char', 'varchar', 'nchar', 'nvarchar') AND n < 0 THEN 'STRING'
           WHEN kind IN ('binary', 'varbinary') AND n > 0 THEN 'VARBINARY(' || n || ')'
           WHEN kind IN ('decimal', 'numeric') AND numeric_precision <> 0
               THEN 'DECIMAL(' || numeric_precision || ',' || coalesce(numeric_scale, 0) || ')'
           WHEN kind = 'bit' THEN 'BOOLEAN'
           WHEN kind IN ('tinyint', 'smallint', 'int', 'bigint', 'date', 'json') THEN upper(kind)
           WHEN kind IN ('decimal', 'numeric') THEN 'DECIMAL'
           WHEN kind = 'money' THEN 'DECIMAL(19,4)'
           WHEN kind = 'smallmoney' THEN 'DECIMAL(10,4)'
           WHEN kind = 'float' THEN 'DOUBLE'
           WHEN kind = 'real' THEN 'FLOAT'
           WHEN kind IN ('char', 'nchar') THEN 'CHAR'
           WHEN kind IN ('varchar', 'nvarchar') THEN 'VARCHAR'
           WHEN kind = 'time' THEN 'VARCHAR(16)'
           WHEN kind IN ('datetime', 'datetime2', 'smalldatetime') THEN 'DATETIME'
           WHEN kind = 'datetimeoffset' THEN 'VARCHAR(34)'
           WHEN kind IN ('binary', 'varbinary', 'image') THEN 'VARBINARY'
           WHEN kind = 'uniqueidentifier' THEN 'VARCHAR(36)'
           ELSE 'STRING'
       END AS target_type
FROM (
    SELECT *, lower(data_type) AS kind, max_length::BIGINT AS n, greatest(50, least(max_length // 5, 500)) AS margin
    FROM cat_columns
)
