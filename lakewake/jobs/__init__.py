"""Restartable batch jobs that modify persisted state."""
