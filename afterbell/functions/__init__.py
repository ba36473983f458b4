"""Column expressions for prices, timestamps and strict string parsing."""
