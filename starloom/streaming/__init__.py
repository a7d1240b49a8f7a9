"""Structured Streaming jobs that maintain warehouse tables as rows land.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch's output under ``batch_id=<n>`` with overwrite, so a replayed
batch (after a failure) replaces its own output instead of doubling it.
"""
