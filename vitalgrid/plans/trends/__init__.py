"""Monthly and yearly trends in opioid deaths."""
