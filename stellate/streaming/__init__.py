"""Structured Streaming jobs: the stream forms of the vote, fact, statement and welcome jobs.

Each job reads its stream with a declared schema, checkpoints progress and
writes every micro-batch under its batch id, so a replayed batch rewrites
the same files and a restart resumes without duplicates.
"""
