"""Data sources and sinks: schemas, input tables, topics and output tables."""
