"""Streaming and incremental batch jobs that update tables as data arrives.

Each job stores its tables and progress in an `output` directory. When rerun with the same
directory, it resumes where it stopped without losing or duplicating data.
"""
