-- The row table built batch by batch equals the row stage over the whole log.
{@preprocess_log}
