"""Structured Streaming versions of the jobs, for sources that deliver data continuously.

The warehouse accepts arbitrarily late orders, so none of these jobs uses an event-time watermark.
"""
