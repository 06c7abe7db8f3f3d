"""Structured Streaming jobs over arriving exports: validation, late-row counts, cleaning and
running revenue totals, each restartable from its checkpoint."""
