"""Detection and repair of duplicate dimension members in the warehouse."""
