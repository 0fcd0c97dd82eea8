"""Whole jobs: the refresh cycle, replays, and one job per named query."""
