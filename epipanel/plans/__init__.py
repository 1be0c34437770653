"""The study's DataFrame transformations: build the panel from the feeds, then derive reports and model tables."""
