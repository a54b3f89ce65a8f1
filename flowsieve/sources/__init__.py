"""Readers and writers for raw files, tables and saved models."""
