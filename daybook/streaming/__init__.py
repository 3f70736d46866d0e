"""Structured Streaming jobs that incrementally update tables as rows arrive.

No job uses a watermark, because corrections arrive weeks late and must still be applied. State
for individual events, orders or files is therefore kept in partitioned tables rather than executor
memory, and each micro-batch rewrites only the affected partitions. Results do not depend on
arrival order, batch boundaries or restarts.
"""
