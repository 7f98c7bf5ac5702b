"""Writers for text reports, year-partitioned Avro files and database tables."""
