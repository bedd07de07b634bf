"""Fraud, churn, risk and compliance analytics over bank transactions, on Apache Spark."""

__version__ = "0.1.0"
