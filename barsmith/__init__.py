"""barsmith: daily market bars on Spark.

Turns landed API responses and CSV replay files into typed
open/high/low/close/volume bars, checks each batch against a data-quality
contract, merges new and corrected bars into a keyed history, and derives
per-ticker return and volatility metrics.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst plans, prunes and pushes down the whole chain.
"""

__version__ = "0.1.0"
