"""Models for encoding, scaling, regression, classification, clustering and dimensionality reduction."""
