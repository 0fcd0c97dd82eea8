"""Structured Streaming forms of the checkout counts, lookups and refresh cycle."""
