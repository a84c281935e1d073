"""Streaming maintenance of the keyed attendance table."""
