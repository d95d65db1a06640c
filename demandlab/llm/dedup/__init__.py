"""Deduplication of repeated passages, near-duplicate texts and near-duplicate vectors."""
