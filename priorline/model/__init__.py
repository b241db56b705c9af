"""Boosted-tree repayment model on Spark ML: parameters, fitting, scoring,
split-count importances, cross-validation and a seeded parameter search."""
