"""DataFrame transformations for cleaning, features, time series, splits and reports."""
