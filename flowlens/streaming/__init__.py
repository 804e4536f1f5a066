"""Structured Streaming jobs: scoring, replay and live metrics.

Every query checkpoints its source offsets and state; every sink writes one
partition per micro-batch with dynamic overwrite, so a restart resumes where
the last committed batch ended and a replayed batch rewrites only its own rows.
"""
