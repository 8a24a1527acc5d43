"""Resumable incremental loads: checkpointed file streams that stop when the input is drained."""
