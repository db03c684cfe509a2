"""Parse raw rows and messages into typed records and reject malformed input."""
