"""Typed scans of the platform tables and the event envelopes."""
