"""Batch entry points that read landed data, apply transformations, report results and publish tables."""
