"""Batch jobs that run operators and write the results to a lake. All jobs are safe to rerun."""
