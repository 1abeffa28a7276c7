"""Price bands for marketplace listings, built on Spark DataFrames.

The library turns raw phone listings, a product catalogue and hand-typed target bands into
a recency-weighted, outlier-trimmed price band per phone variant, scores the bands against
their targets, and offers the quality, catalogue, history and streaming jobs a data team
runs around that core job.
"""

from pricebands.config import BandConfig, DEFAULT_CONFIG

__all__ = ["BandConfig", "DEFAULT_CONFIG"]
