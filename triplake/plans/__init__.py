"""Batch jobs that write to a lake. Each is safe to rerun after an interruption."""
