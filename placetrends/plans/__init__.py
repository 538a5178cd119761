"""Whole jobs: each function reads the tables it needs from a folder, composes
the operators and returns a DataFrame (and, where the job publishes files,
writes them under a fresh folder of the shared work directory first)."""
