"""Idempotent batch jobs that take their sources, targets and dates as arguments.

Exceptions are never caught here: a failed read or write fails the job so the scheduler can retry.
"""
