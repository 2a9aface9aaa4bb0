"""Lookups, sales aggregates, change checks and guards, change groups and ordered admission."""
