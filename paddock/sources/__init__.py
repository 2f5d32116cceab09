"""Data sources and sinks: input table definitions, the schema registry, outputs and scratch storage."""
