"""Structured Streaming jobs. Each stores its output table and checkpoint under one directory.

Field stations can upload days late, so late data is never dropped. Historical state is stored in
tables partitioned by day, and each micro-batch reads only the partitions it affects.
"""
