"""Storage layer: versioned tables, the monthly ledger and the shared scratch directory."""
