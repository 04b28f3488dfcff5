SELECT * RENAME (tipo_servicio AS servicio, fecha_de_corte AS fecha_corte,
                 motivo_habilitac AS permiso_oper)
FROM registry
