"""Response models. Each is trained on a DataFrame with a 0/1 `label` and no missing feature values."""
