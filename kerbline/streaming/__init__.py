"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

Corrections can arrive months late and must not be dropped, so the jobs use no watermarks. A state store would
therefore grow without bound, so each job keeps its state in its stored tables, and each micro-batch reads only
the part it affects.
"""
