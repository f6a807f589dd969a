"""Readers that turn stored raw inputs (HTML pages, CSV bodies, JSON responses) into rows."""
