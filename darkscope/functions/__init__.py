"""Column functions shared by the operators: text, tokens, prices, times and hashing."""
