"""Jobs that load logs into stored tables and keep those tables up to date."""
