"""Column expressions: text parsing, JSON, release formats and the OpenSSL binding."""
