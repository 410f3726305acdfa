"""Filters, rollups and audience queries over the impression log."""
