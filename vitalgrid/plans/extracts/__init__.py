"""Record-level extracts and custom tabulations for ad hoc analysis."""
