SELECT row_id,
       if(vigencia_hasta IN ('88881231', '88881231.0'), NULL, vigencia_hasta) AS vigencia_hasta
FROM registry
