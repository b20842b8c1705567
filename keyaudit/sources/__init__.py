"""Readers of audited tables and declarations, and the report store."""
