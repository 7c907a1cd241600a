"""Structured Streaming jobs that keep warehouse tables up to date.

No job sets a watermark: counterparts and corrections are valid at any age, so late data must never be dropped.
"""
