"""Jobs: each builds one result from the raw tables (or the published tables) as DataFrame plans."""
