"""Structured Streaming jobs that incrementally update warehouse tables as uploads and deliveries arrive."""
