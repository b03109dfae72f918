"""Writers: the day-partitioned snapshot store, quarantine tables and the
post outbox."""
