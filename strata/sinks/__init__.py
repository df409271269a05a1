"""Writers for layer tables, gold snapshots, the audit history and the batch ledger."""
