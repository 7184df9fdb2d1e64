"""railbird: poker hand-history analytics as Spark DataFrame jobs.

The library turns raw hand-history text into a typed action table, derives
per-player statistics by position and street, joins those statistics to table
states read from screenshots by a caller-supplied model, and replays a region
of interest over recorded object detections.  Every public function takes and
returns DataFrames; jobs that write take their paths as arguments.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
