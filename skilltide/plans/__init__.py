"""Batch jobs that build and maintain the stored Silver and Gold layers."""
