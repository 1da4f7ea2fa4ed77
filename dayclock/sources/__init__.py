"""Readers for the fleet's tables and streams, always with declared schemas."""
