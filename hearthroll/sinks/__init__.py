"""Writers for the serving table, SQL databases, JSON and region-partitioned tables."""
