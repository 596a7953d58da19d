"""Diet, health and task analytics over many people's daily Markdown notes, on Apache Spark."""
