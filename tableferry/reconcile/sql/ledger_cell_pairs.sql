WITH copies AS (
    SELECT row_number() OVER () AS copy_no, * EXCLUDE (migrated_at, source_schema) FROM wh_ledger
),
warehouse_cells AS (
    FROM (SELECT copy_no, entry_no, updated_at AS edited, COLUMNS(* EXCLUDE (copy_no, entry_no))::VARCHAR FROM copies)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (copy_no, entry_no, edited))))
),
source_cells AS (
    FROM (SELECT entry_no, updated_at AS edited, COLUMNS(* EXCLUDE (entry_no))::VARCHAR FROM src_ledger)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (entry_no, edited))))
)
SELECT entry_no, copy_no, column_name, s.content AS at_source, w.content AS in_warehouse,
       s.content IS DISTINCT FROM w.content AS differs, s.edited IS DISTINCT FROM w.edited AS was_edited
FROM warehouse_cells w JOIN source_cells s USING (entry_no, column_name)
