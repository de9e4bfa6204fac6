"""Streaming and incremental maintenance of the study's tables."""
