CASE WHEN row_count < 10000 THEN 2 WHEN row_count < 100000 THEN 4 WHEN row_count < 500000 THEN 12
     WHEN row_count < 1000000 THEN 16 WHEN row_count < 10000000 THEN 20
     ELSE least(row_count // 500000, 100) END::INT
