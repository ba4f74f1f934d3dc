"""Column-level building blocks (built-in Spark expressions only)."""

from feedlake.functions.columns import *
