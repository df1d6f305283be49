"""Column expressions for cleaning, keys, measures and markup."""
