"""Batch jobs that write their results to folders. All are safe to rerun."""
