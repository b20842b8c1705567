"""Structured Streaming audits of arriving rows."""
