"""Jobs and analyses that combine operators and sources to process case and country data."""
