"""Multi-step jobs: extract a release to staging, load staging into the store, maintain it."""
