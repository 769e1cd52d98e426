"""Structured Streaming jobs: submission lines processed as their files arrive.

Lines arrive as files in a landing folder (one or more Parquet files per delivered CSV),
oldest first.  Each line is bound to its file's header from the static
``submission_files`` table and cleaned by the same row rules as the batch panel.  State
and progress live in the checkpoint folder, so a stopped job resumes without losing or
repeating a file.
"""
