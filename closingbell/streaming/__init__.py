"""Structured Streaming jobs: files land in a folder, micro-batches update
stored tables, progress lives in a checkpoint folder on shared storage."""
