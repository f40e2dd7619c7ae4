"""Role-based SQL access to the domains."""
