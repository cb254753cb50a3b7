"""Structured Streaming forms of the operators: landing lines with a
quarantine, window counts and top-N emitted when windows close, and keyed
stateful detectors that survive restarts through their checkpoints."""
