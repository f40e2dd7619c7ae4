"""Warehouse operations: refreshes, loads, merges, sandboxes and recovery drills."""
