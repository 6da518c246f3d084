"""Jobs that combine operators with storage, quality checks and restart handling."""
