"""Batch jobs that define what to read, what to recompute and which date partitions to overwrite."""
