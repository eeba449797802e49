"""Structured Streaming implementations of the crawl, running aggregates and progress monitor."""
