"""Structured Streaming jobs.

Each job takes streaming DataFrames from any source and a `StreamOutput`. Checkpoints are stored
alongside the output tables, so restarting a job with the same output resumes it. No job sets a
watermark, so results are independent of arrival order and state grows with the input.
`build_session` configures the RocksDB state store to keep that state on disk.
"""
