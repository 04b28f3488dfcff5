SELECT row_number() OVER (ORDER BY min(row_id)) AS id_caracteristicas_tecnicas,
       n_asientos, n_llantas, carga_util, p_seco, p_bruto, largo, ancho, alto
FROM ${cleaned_rows}
GROUP BY n_asientos, n_llantas, carga_util, p_seco, p_bruto, largo, ancho, alto
