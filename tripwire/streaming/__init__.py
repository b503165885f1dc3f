"""Structured Streaming: the stateful scorer, its sinks and windowed activity counts.

The stream applies the same Column rules as the batch jobs; only "attach the
previous transaction" differs: batch uses windows, the stream keeps one small
state row per user in the checkpointed state store.
"""
