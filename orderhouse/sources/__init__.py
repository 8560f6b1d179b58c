"""Data sources and sinks: input tables, the data lake, the catalog and JDBC."""
