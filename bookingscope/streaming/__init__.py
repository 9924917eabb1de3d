"""Incremental and streaming jobs with checkpointed progress."""
