"""Target tables for the jobs. Loads are idempotent, so they can be retried after a failure."""
