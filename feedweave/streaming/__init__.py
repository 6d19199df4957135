"""Structured Streaming jobs over topic-shaped inputs."""
