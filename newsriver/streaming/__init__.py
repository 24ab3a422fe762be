"""Structured Streaming runners over the message bus.

Every runner checkpoints offsets and operator state under a caller's
checkpoint folder, so a stopped query resumes without loss or repeats.
Sinks written from ``foreachBatch`` overwrite a per-batch folder, which
makes a replayed micro-batch replace its own output.
"""
