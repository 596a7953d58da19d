"""Data sources and sinks: input tables, note folders and lake storage."""
