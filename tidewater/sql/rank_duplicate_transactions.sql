-- Rank within duplicate groups.
WITH {transactions}
SELECT transaction_id, CAST(dup_rank_all AS INTEGER) AS dup_rank, CAST(group_size_all AS BIGINT) AS group_size FROM dup_ranked WHERE is_candidate
