"""Scheduled end-to-end jobs: the daily load, the full refresh and the profile report."""
