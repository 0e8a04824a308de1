"""Structured Streaming jobs: payments, views and landed lines ingested as they arrive.

Every job keeps its progress in a checkpoint folder and writes through `foreachBatch` with
appends that are idempotent on the output key, so a micro-batch replayed after a stop adds
nothing and a restarted job resumes without loss or duplicates.
"""
