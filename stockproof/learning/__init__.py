"""Models trained on the ledger: false alarm classification, fault clustering and anomaly detection."""
