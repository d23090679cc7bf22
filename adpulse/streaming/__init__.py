"""Structured Streaming forms of the incremental jobs.

Every job reads its table as a file stream, keeps its progress (and, where
used, its aggregation state) in a checkpoint folder, and publishes results
per micro-batch into a changelog folder keyed by batch ID.  A batch replayed
after a failure rewrites its own folder, so restarts neither lose nor double
count rows.
"""
