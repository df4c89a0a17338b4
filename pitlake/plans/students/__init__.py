"""Student feature store: cleaning, snapshots and features per student and period."""
