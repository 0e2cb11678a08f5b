"""Track changes to the register between exports and through the update feed."""
