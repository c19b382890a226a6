"""Incremental streaming jobs.

Each call processes all available data and returns, so it can be scheduled at any frequency. Progress
is tracked in a checkpoint that is tied to the job's output: keep or delete the two together. All
writes are idempotent, so replaying a batch after an interruption has no effect.
"""
