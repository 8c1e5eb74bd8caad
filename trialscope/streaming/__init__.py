"""Streaming jobs over summary uploads and the model call log."""
