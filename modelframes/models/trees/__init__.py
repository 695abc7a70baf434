"""Shared components for random forests and boosted trees: binned counts, split finding and distributed training."""
