"""Idempotent batch jobs that write to a `Warehouse` and are safe to rerun after an interruption."""
