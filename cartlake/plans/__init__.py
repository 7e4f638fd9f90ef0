"""Models and jobs: staging, marts, quality checks, analytics, refresh."""
