"""Whole runs built from the operators: the weekly refresh, replays and resumes."""
