"""Structured Streaming jobs that keep customer balances current."""
