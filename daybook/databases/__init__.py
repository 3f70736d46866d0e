"""Relational database connectors that read and write in parallel on the executors."""
