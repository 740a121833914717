"""Declared schemas, readers and decoders for the raw inputs."""
