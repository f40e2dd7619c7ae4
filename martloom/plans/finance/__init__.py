"""The finance domain: budget versus actuals by cost center and general ledger account."""
