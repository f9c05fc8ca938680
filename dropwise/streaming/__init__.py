"""Execution, storage and monitoring utilities for streaming queries."""
