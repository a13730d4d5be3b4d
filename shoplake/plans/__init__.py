"""Composite jobs: the scheduled runs that read, transform and write layers."""
