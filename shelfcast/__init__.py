"""shelfcast: inventory demand and replenishment analytics on Spark.

Items, stock bins and sales lines go in; trailing-average forecasts, stock
positions per region, demand and shortage reports, a valued purchase plan and
its published snapshots come out.  Every step is a DataFrame transformation.
"""

from .config import DEFAULT_AS_OF, DEFAULT_CONFIG, Config

__version__ = "0.1.0"

__all__ = ["Config", "DEFAULT_AS_OF", "DEFAULT_CONFIG", "__version__"]
