WITH days AS ${date_texts}, judged AS (
  SELECT row_id, src_file, [reason FOR reason IN [
    if(regexp_matches(ruc, '[1-9]'), NULL, 'no_company'),
    if(regexp_matches(placa, '[1-9]'), NULL, 'no_plate'),
    if(list_count([fecha_resolucion, vigencia_hasta, fecha_de_corte])
       > list_count([granted.day, ends.day, cutoff.day]), 'bad_date', NULL),
    if(nullif(ends.day, DATE '8888-12-31') < granted.day, 'ends_before_start', NULL),
    if(list_bool_or([NOT isnan(n) AND (n <> floor(n) OR n >= 2 ** 63 OR n < -(2 ** 63))
                     FOR n IN [anio_fab, n_ejes, n_asientos, n_llantas]]), 'not_whole', NULL),
    if(least(carga_util, p_seco, p_bruto, largo, ancho, alto) <= 0, 'not_positive', NULL),
    if(p_bruto < p_seco AND NOT isnan(p_seco), 'lighter_than_empty', NULL)
  ] IF reason IS NOT NULL] AS reasons
  FROM registry
  LEFT JOIN days granted ON granted.cell = fecha_resolucion
  LEFT JOIN days ends ON ends.cell = vigencia_hasta
  LEFT JOIN days cutoff ON cutoff.cell = fecha_de_corte
)
SELECT * FROM judged WHERE reasons <> []
