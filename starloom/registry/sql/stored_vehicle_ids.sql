SELECT row_id, placa,
       (SELECT min(id_vehiculo) FROM ${sound_vehicles} member
        WHERE member.placa IS NOT DISTINCT FROM registry.placa) AS id_vehiculo
FROM registry
