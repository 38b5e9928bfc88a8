"""Route analysis, zone flows and fleet allocation."""
