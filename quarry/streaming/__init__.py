"""File-triggered incremental jobs (Structured Streaming with checkpoints)."""
