"""Structured Streaming sources over tables and replay-safe sinks.

Every sink here writes a micro-batch into a folder named after its batch id and overwrites
it when the batch runs again, so a restart from the checkpoint (which may replay the last
batch) neither loses nor double counts anything.
"""
