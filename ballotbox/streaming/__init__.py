"""Structured Streaming jobs: the live counter, the intake stream and the snapshot change stream."""
