"""Customer value and churn: recency, frequency and monetary value (RFM), segments and retention."""
