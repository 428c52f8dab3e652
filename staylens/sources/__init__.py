"""Readers and writers. Every reader accepts a plain path or a versioned output folder published by a job."""
