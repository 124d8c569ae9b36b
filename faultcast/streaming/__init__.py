"""Structured Streaming versions of validation, registry upkeep and daily alerting."""
