"""Continuously running pipelines over the live feeds.

Each pipeline reads a feed as a file stream, transforms each micro-batch
with the same operators the batch reports use, and writes to a keyed
table.  A keyed table is a folder of per-batch folders; a replayed batch
overwrites its own folder, and readers resolve the winning row per key, so
replays, restarts and late rows never change the answer.
"""
