SELECT *, sum(row_count) OVER (PARTITION BY lake_schema, lane_no)::BIGINT AS lane_rows
FROM (
    SELECT lake_schema, table_name, row_count,
           [1, 2, 3, 4, 4, 3, 2, 1][
               (row_number() OVER (PARTITION BY lake_schema ORDER BY row_count DESC, table_name) - 1) % 8 + 1
           ] AS lane_no
    FROM lake_tables
    WHERE row_count > 0
)
