"""Structured Streaming jobs that incrementally update staging, the warehouse and a dashboard."""
