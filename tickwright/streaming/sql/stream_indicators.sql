SELECT * FROM $indicator_table_incremental
