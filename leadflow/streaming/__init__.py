"""Structured Streaming jobs over the webhook and model-reply logs."""
