"""Jobs that create, load, consolidate, verify and maintain the warehouse."""
