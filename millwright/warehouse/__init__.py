"""Table definitions, storage and dimensions for the star schema."""
