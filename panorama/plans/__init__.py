"""The feature-table build, its source panels, and the refresh, clean and export plans."""
