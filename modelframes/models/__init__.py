"""Classifier families that fit, cross-validate and predict on distributed tables."""
