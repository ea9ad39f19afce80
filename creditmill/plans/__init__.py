"""Batch jobs that read from and write to storage paths. Each is safe to rerun after an interruption at any point."""
