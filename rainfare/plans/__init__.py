"""Jobs that persist their outputs: the batch ETL, the marts and their incremental maintenance."""
