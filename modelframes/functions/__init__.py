"""Column expressions: number parsing, request payloads, class scores and test statistics."""
