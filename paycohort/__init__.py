"""Engagement and retention analytics on payments from manufacturers to healthcare professionals."""

__version__ = "0.1.0"
