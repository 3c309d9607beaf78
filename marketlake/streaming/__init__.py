"""Structured Streaming loaders: landed quote payloads and executed trades."""
