SELECT row_number() OVER (ORDER BY min(row_id)) AS id_combustible, combustible
FROM registry
WHERE combustible IS NOT NULL
GROUP BY combustible
