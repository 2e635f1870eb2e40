"""Jobs: batch queries, the backfill and the live streaming job."""
