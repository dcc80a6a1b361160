"""Tests of the training-data operators on small made-up tables."""
