"""Models trained on ledger and loan data using Spark ML or plain aggregates."""
