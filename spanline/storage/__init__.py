"""Storage layer for jobs: shared scratch space and numbered, committed versions."""
