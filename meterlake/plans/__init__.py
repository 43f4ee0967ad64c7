"""End-to-end jobs: warehouse loads, reports, exports and model training."""
