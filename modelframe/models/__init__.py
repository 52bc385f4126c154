"""Pluggable models: interfaces, adapters, offline stubs and the model registry."""
