"""Structured Streaming jobs that apply fitted rules to incoming rows and maintain running statistics."""
