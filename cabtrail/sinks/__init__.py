"""Writers: tables by format name and the partitioned trip lake."""
