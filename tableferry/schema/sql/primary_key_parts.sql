SELECT * FROM cat_keys
WHERE ref_table IS NULL AND regexp_matches(lower(constraint_name), '^pk|_pk$|_pkey$|^primary$')
