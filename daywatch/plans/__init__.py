"""Batch jobs that read from and write to storage paths. Each is idempotent and can be rerun after an interruption."""
