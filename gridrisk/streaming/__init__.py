"""Continuous scoring of request files."""
