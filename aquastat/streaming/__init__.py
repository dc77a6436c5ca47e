"""Structured Streaming versions of the running per-station and per-model aggregates."""
