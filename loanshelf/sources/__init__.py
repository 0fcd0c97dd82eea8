"""Typed table reads, the JSON snapshot codec and the versioned snapshot store."""
