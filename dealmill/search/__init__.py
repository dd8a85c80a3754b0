"""Batch entity resolution of names, emails and IDs to accounts."""
