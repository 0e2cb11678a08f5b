"""Low-cost approximate statistics from mergeable sketches, each with a known error bound."""
