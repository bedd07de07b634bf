"""Models trained on transaction history for cases where fixed rules and weights are insufficient."""
