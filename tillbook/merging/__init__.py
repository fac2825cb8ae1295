"""Incrementally update stored tables and aggregates from change feeds and files.

Every job leaves its input unchanged and publishes its output as one atomic release, so an
interrupted run never exposes a partially merged table and reruns are idempotent.
"""
