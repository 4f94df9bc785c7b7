"""Structured Streaming jobs: every job reads its input as a stream, keeps
its progress (and any state) in a checkpoint, and writes through an
idempotent sink, so a stopped job resumes where it left off."""
