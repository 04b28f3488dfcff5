SELECT id_column, id AS id_value, if(n IS NULL, 'orphan', 'ambiguous') AS problem,
       coalesce(n, 0) AS n_members, count(*) AS n_facts
FROM ${fact_ids}
LEFT JOIN (SELECT id_column, id, count(DISTINCT content) AS n FROM ${stored_members} GROUP BY ALL)
USING (id_column, id)
WHERE n IS DISTINCT FROM 1
GROUP BY ALL
