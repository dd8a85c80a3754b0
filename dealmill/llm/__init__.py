"""Text corpus preparation for language model training: filter, deduplicate, label, tokenize and pack.

Operators take a DataFrame with ``doc_id`` and ``text``. Rows that match on both are treated as the same
document and get the same result. Documents are ordered by id, nulls last. Operators that add columns
overwrite input columns of the same name and pass all others through unchanged.
"""
