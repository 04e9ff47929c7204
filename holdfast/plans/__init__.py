"""Multi-step jobs: the warehouse build and the daily refresh."""
