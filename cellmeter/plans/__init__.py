"""Idempotent batch jobs. Each can be rerun after a failure without duplicating its output."""
