"""Typed readers and writers: the impression log, catalogs and stored rollups."""
