"""End-to-end jobs that read and publish warehouse tables: build, refresh and dashboard."""
