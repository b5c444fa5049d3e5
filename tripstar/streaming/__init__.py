"""Structured Streaming jobs. None uses a watermark, because arbitrarily late data must still be counted."""
