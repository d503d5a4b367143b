"""Jobs over the bank's change logs, composed from the operators."""
