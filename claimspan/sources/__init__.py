"""Data sources and sinks: table definitions, CSV files, databases and the warehouse."""
