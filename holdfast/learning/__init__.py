"""MLlib models trained on customer data. Each can be saved and applied to new data."""
