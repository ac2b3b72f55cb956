"""Readers and writers for delivered files, warehouse tables and databases."""
