"""Intermediate stages of the opioid panel pipeline, for debugging unexpected results."""
