"""Structured Streaming jobs over the order topic. Each resumes from its checkpoint without data loss or duplicates."""
