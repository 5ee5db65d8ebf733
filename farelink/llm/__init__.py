"""Preparing text corpora for training: cleaning, scanning, matching near copies, encoding and packing."""
