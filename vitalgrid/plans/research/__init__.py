"""Research datasets and statistical models."""
