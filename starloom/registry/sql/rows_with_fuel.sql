SELECT row_id, combustible FROM registry WHERE combustible IS NOT NULL
