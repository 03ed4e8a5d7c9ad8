"""Schemas, readers, writers and path utilities."""
