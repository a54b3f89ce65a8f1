"""Batch jobs that combine operators and publish tables and models to an output directory."""
