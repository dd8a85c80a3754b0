"""Models that transform raw feeds into cleaned staging views, rollups and marts."""
