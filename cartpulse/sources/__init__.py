"""Data sources and sinks: record tables, topics, result tables and temporary storage."""
