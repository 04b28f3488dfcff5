SELECT * EXCLUDE (src_file, received_at, n_ejes, observaciones) FROM registry
