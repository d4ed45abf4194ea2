"""Idempotent batch jobs that read one layer of the lake and write another."""
