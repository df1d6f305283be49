"""Extracts variant specifications from model pages."""
