"""Reusable column expressions and small DataFrame helpers."""
