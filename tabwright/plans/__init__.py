"""End-to-end batch jobs. Each takes paths and settings and chains sources, operators and models."""
