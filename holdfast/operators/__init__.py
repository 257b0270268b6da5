"""Business logic as DataFrame-to-DataFrame transformations. None of them publishes data."""
