WITH wanted(table_name, needed) AS (VALUES
  ('dim_empresa', ['id_empresa', 'ruc', 'razon_social']),
  ('dim_vehiculo',
   ['id_vehiculo', 'placa', 'anio_fab', 'n_chasis', 'n_motor', 'marca', 'servicio', 'clase']),
  ('dim_caracteristicas_tecnicas',
   ['id_caracteristicas_tecnicas', 'n_asientos', 'n_llantas', 'carga_util', 'p_seco', 'p_bruto',
    'largo', 'ancho', 'alto']),
  ('dim_combustible', ['id_combustible', 'combustible']),
  ('dim_tiempo', ['id_tiempo', 'fecha_resolucion', 'vigencia_hasta', 'fecha_corte', 'anio', 'mes']),
  ('hecho_vehiculo_carga',
   ['id_tiempo', 'id_empresa', 'id_vehiculo', 'id_caracteristicas_tecnicas', 'id_combustible',
    'permiso_oper'])
), checked AS (
  SELECT d.table_catalog, table_name,
         list_transform(column_list, lambda c: c.column_name) AS present,
         [c.column_name FOR c IN column_list IF c.is_nullable = 'NO'] AS strict, needed
  FROM (SELECT DISTINCT table_catalog FROM info_tables) d
  CROSS JOIN wanted
  LEFT JOIN ${catalog_inventory} i
    ON i.table_catalog = d.table_catalog AND table_key = 'public.' || table_name
), differences AS (
  SELECT table_catalog, table_name,
         if(present IS NULL, NULL, list_sort([n FOR n IN needed IF NOT list_contains(present, n)]))
           AS missing,
         list_sort([n FOR n IN strict IF NOT list_contains(needed, n)]) AS extra_required
  FROM checked
)
SELECT table_catalog, table_name,
       CASE WHEN missing IS NULL THEN 'no_table' WHEN missing || extra_required = [] THEN 'ready'
            ELSE 'mismatch' END AS status,
       missing, extra_required
FROM differences
