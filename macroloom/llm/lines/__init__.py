"""Corpus-wide removal of duplicate and near-duplicate lines. See `dedup` for the entry points."""
