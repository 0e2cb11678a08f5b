"""Parse the raw export into typed columns and show the effect of each cleaning rule."""
