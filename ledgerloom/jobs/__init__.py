"""Batch jobs. Each reads from `Locations`, applies operators, writes its outputs and returns the main result."""
