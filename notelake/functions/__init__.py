"""Column expressions shared by all jobs: text, dates, numbers and keys."""
