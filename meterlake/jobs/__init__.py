"""Batch jobs that write warehouse tables. Each is safe to rerun or restart after a failure."""
