"""Analyses on top of the marts that go beyond the dashboards."""
