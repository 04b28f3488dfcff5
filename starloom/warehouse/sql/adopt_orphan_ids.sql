SELECT id_column, id_value, n_facts FROM ${warehouse_broken_references} WHERE problem = 'orphan'
