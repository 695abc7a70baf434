"""Structured Streaming jobs for request serving, daily performance metrics and degradation detection."""
