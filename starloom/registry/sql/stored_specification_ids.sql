SELECT cleaned.row_id, n_asientos, n_llantas, carga_util, p_seco, p_bruto, largo, ancho, alto,
       stored_id AS id_caracteristicas_tecnicas
FROM ${cleaned_rows} cleaned
JOIN ${row_keys} USING (row_id)
WHERE id_column = 'id_caracteristicas_tecnicas'
