"""Readers for the stored tables and the landed JSON record feeds."""
