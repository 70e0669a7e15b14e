"""The jobs a data team runs: each reads the tables in ``tables_dir`` and
returns a DataFrame; jobs that deliver files also write them."""

from redeemkit.plans import feature_jobs, ingest, models, profiles, samples

__all__ = ["feature_jobs", "ingest", "models", "profiles", "samples"]
