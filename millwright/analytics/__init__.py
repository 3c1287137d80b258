"""Reports on failures, condition and usage for each equipment type."""
