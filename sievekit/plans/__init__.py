"""Whole runs composed from the operators: batch, from landed files, merges, backfills."""
