"""Readers with declared schemas: corpus tables, JSON Lines, raw feeds."""
