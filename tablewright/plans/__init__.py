"""Orchestration for materializing models, snapshots, seeds and whole projects as tables."""
