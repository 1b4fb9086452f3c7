"""Column expressions for timestamps, message payloads and text."""
