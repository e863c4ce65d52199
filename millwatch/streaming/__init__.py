"""Streaming jobs. Each module's `run` takes input, output and checkpoint locations and a `Schedule`."""
