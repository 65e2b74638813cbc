"""Data sources and sinks: topics, directories, catalog tables and databases."""
