"""Structured Streaming jobs over listens that arrive as new files in ``interactions_test``.

Arbitrarily late data is accepted, so there are no watermarks and state is stored off-heap in RocksDB. Offsets and state
are checkpointed under the output directory, so a job rerun with the same directories processes only new files.
"""
