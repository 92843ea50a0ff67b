"""Declared-schema readers and writers: index, attempt log, image store, tensor files, checkpoints."""
