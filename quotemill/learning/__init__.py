"""Models trained on staged quotes: propensity, regression, segmentation, forecasting, outliers."""
