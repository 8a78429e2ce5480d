"""Readers with declared schemas, source filters and corpus labelling."""
