"""End-to-end batch jobs that take input and output paths, and the customer analyses they run."""
