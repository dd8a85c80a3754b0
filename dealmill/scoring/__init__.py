"""Propensity models for deal wins, lead conversion and account churn.

Examples use a time-based split: the oldest form the training set, later labelled examples are held
out for testing, and those without a known outcome are only scored.
"""
