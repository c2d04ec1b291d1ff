"""Span annotators, text encoders, classifiers and theme predictors: built-in and user-supplied."""
