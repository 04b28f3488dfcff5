SELECT row_id, src_file, row_number() OVER (ORDER BY row_id) AS row_no FROM registry
