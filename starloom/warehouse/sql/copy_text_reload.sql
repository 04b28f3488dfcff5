SELECT * REPLACE (
         nullif(ruc, '\N') AS ruc, nullif(razon_social, '\N') AS razon_social,
         nullif(placa, '\N') AS placa, nullif(n_chasis, '\N') AS n_chasis,
         nullif(n_motor, '\N') AS n_motor, nullif(marca, '\N') AS marca,
         nullif(servicio, '\N') AS servicio, nullif(clase, '\N') AS clase,
         nullif(combustible, '\N') AS combustible, nullif(permiso_oper, '\N') AS permiso_oper)
FROM ${clean_registry}
