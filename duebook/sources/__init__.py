"""Table sources and sinks: directories, table stores, the SQL catalog and relational databases."""
