"""Analyses: functions from telemetry DataFrames to a result DataFrame.

None of them creates a session, collects rows or writes; the jobs in
:mod:`killfeed.plans` do that.
"""
