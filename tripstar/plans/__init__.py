"""Batch jobs that modify a lake. Each is safe to rerun after an interruption."""
