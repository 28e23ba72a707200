"""DataFrame -> DataFrame building blocks: latest-per-key, look-back windows, global ranks,
running totals, exact metrics, quantile buckets, drivers and TreeSHAP."""
