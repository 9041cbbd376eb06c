"""Composed jobs: extraction, layer refreshes, warehouse loads and the end-to-end run."""
