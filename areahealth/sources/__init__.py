"""Scans of landed registry, population and geography files."""
