"""DataFrame operators of the ledger jobs: periods, enrichment, selection, features, graph."""
