"""Emotion and hostility tracking over social-media posts, on Spark."""

__version__ = "0.1.0"
