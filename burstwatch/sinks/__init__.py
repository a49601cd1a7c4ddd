"""Outputs: text archives, console reports and keyed record sinks."""
