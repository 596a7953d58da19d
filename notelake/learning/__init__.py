"""Models that infer information missing from the notes. Training and inference run on Spark."""
