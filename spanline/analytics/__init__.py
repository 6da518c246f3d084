"""Coverage, timeline and graph analytics over a built catalogue."""
