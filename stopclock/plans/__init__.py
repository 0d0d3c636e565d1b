"""Batch jobs. Each is idempotent and safe to rerun after an interruption."""
