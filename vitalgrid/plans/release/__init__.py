"""Public release tables, with small counts suppressed to prevent re-identification."""
