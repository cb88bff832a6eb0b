"""DataFrame-to-DataFrame operators: staging, marts, analytics, checks, models."""
