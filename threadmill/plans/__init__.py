"""Restartable multi-step jobs that combine sources, operators and sinks."""
