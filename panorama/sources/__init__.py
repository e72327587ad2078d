"""Reading sources by logical name, and storing, upserting and exporting tables."""
