SELECT * FROM src_activity s ANTI JOIN wh_activity w ON w.log_id IS NOT DISTINCT FROM s.log_id
