"""Structured Streaming jobs over the stock ledger."""
