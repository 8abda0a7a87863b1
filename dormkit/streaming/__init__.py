"""Streaming loads of the landed feeds and the reports they keep current."""
