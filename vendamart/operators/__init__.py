"""Domain-independent, skew-tolerant DataFrame operators."""
