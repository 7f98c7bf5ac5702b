"""User accounts: the source table, its change log, and its partitioned Avro imports."""
