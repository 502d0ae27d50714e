"""Structured Streaming versions of the flight load and its running KPIs.

Every stream keeps its progress and state in a checkpoint folder and writes
through idempotent sinks, so a stopped query restarted on the same
checkpoint neither loses nor repeats a row.
"""
