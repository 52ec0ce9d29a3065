"""Structured Streaming jobs: files arriving in a folder, checkpointed, restartable without loss or doubles."""
