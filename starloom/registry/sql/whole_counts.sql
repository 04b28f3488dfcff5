SELECT row_id, anio_fab, n_ejes, n_asientos, n_llantas FROM ${cleaned_rows}
