"""Small drill-down extracts that expose the source rows or intermediate results behind a published metric."""
