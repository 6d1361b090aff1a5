"""Structured Streaming jobs over raw tables read as streams of landed files."""
