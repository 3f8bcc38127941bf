"""Statistical models of the loss table, with distributed training and inference."""
