"""Structured Streaming: replayable file-stream sources, runners, exactly-once sinks and windowed operators."""
