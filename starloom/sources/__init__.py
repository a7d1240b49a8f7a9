"""Readers for staging tables and writers for warehouse tables."""
