"""Operators for preparing language-model training text: fingerprints, mixing, filters, tokens and de-duplication."""
