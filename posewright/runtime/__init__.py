"""Runtime utilities for all jobs: session setup, shared storage, code distribution and skew-safe joins."""
