"""Restartable Spark jobs for feeds that arrive as CSV files in drop folders."""

from dropwise.sources.drop_folder import DropFolder
from dropwise.streaming.run import Run
from dropwise.streaming.tables import read_output

__all__ = ["DropFolder", "Run", "read_output"]
