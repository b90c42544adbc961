"""Multi-step jobs that read DataFrames and publish tables to a store."""
