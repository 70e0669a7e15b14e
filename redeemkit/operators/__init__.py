"""DataFrame operators: segments, feature tables, profiles, sketches, forests."""

from redeemkit.operators import features, profiling, segments, sketches

__all__ = ["features", "profiling", "segments", "sketches"]
