"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run, then stops and returns its output table.
Rerunning it with the same ``work_dir`` resumes from its checkpoint without losing or duplicating rows.
"""
