"""Structured Streaming jobs: each warehouse layer as a checkpointed stream over stored topics."""
