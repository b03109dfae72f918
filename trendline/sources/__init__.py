"""Readers for stored snapshot tables and landed API responses."""
