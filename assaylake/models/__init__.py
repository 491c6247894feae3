"""Models trained on the transaction fact table. Spark aggregates the data; only bounded summaries are collected."""
