"""Column expressions for numbers, timezone-naive timestamps, CSV text, sensor maps and failure rules."""
