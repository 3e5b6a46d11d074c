"""Batch jobs that compose the operators, share intermediate tables and publish their results as runs."""
