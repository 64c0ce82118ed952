"""Domain pipelines: epidemic feeds, loan risk and passenger survival."""
