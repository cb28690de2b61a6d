"""Loads and reports over sources that keep arriving (Structured Streaming)."""
