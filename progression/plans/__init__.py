"""The study's jobs, composed from :mod:`progression.operators`."""
