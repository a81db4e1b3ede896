"""Batch jobs that fetch, load, audit and maintain the stored data."""
