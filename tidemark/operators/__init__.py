"""DataFrame operators: column mapping and checks, the versioned merge, the batch ledger, job metrics."""
