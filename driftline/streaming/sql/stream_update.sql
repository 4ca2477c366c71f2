SELECT * FROM incremental_update
