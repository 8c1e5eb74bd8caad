"""Prompt building, model clients, batch inference, report batches and incremental refresh."""
