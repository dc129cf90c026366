"""Multi-step jobs: the daily pipeline and warehouse setup."""
