WITH numbered AS (
    SELECT entry_no, migrated_at, dense_rank() OVER (ORDER BY migrated_at NULLS FIRST) AS load_no FROM wh_ledger
),
loads AS (
    SELECT load_no, migrated_at, count(*) AS row_count, count(DISTINCT entry_no) AS loaded_keys,
           count(DISTINCT entry_no) FILTER (load_no = first_load) AS new_keys
    FROM (SELECT *, min(load_no) OVER (PARTITION BY entry_no) AS first_load FROM numbered)
    GROUP BY ALL
)
SELECT *, row_count - new_keys AS wasted_rows, sum(new_keys) OVER (ORDER BY load_no)::BIGINT AS keys_so_far
FROM loads
