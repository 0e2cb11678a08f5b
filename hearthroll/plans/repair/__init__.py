"""Find invalid, missing and duplicate entries, and suggest corrections."""
