"""Shared column expressions of the pool's reports."""
