"""Structured Streaming jobs over files that land in a folder.

Every job reads new files exactly once, keeps its progress (and any state) in a
checkpoint folder, and writes to a sink that a restart neither duplicates nor loses.
Jobs run with an ``availableNow`` trigger: process what has landed, then stop; running
again later continues from the checkpoint.
"""
