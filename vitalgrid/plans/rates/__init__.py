"""Death rates by county, state and population group."""
