"""Batch jobs that load the feeds, refresh and export the marts, and build the dashboards."""
