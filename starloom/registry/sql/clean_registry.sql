SELECT * EXCLUDE (src_file, received_at) FROM ${cleaned_rows}
