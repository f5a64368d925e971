"""DataFrame transformations for extracting features from images and computing metrics from predictions."""
