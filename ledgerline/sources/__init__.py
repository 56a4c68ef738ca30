"""Readers of the landed feeds, the staging log and the stored tables."""
