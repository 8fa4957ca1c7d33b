"""Jobs that build, store, extend and incrementally refresh county-month panels."""
