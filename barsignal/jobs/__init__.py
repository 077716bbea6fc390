"""Batch jobs that process their inputs and write tables to an output directory."""
