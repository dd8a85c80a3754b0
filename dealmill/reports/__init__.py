"""Dashboard reports, one module per page.

Each report takes a mart, either materialized or lazy. The marts have one row per deal or lead, so
counts need no deduplication. Columns that end in ``_pct`` are fractions.
"""
