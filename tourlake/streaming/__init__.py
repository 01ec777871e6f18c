"""Continuous maintenance of the versioned staging tables with Structured Streaming."""

from tourlake.streaming.staging import run_staging_stream, start_staging_stream

__all__ = ["run_staging_stream", "start_staging_stream"]
