"""Training, persistence and inference for next-close prediction models."""
