"""Relational operators: pure DataFrame-to-DataFrame functions that compose
with ``DataFrame.transform``. None of them collects data to the driver."""
