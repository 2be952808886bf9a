"""Retention classifier, model evaluation and explainability, and engagement segmentation."""
